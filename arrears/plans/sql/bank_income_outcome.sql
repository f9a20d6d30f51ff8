-- Bank means pivoted to income (type 0) and outcome (type 1), with the bank time gap.
WITH m AS (
  SELECT userid, trade_type, avg(trade_amount) AS a, avg(tm_encode) AS t
  FROM bank_detail WHERE trade_type IS NOT NULL GROUP BY userid, trade_type
), p AS (
  SELECT userid,
         max(CASE WHEN trade_type = 0 THEN a END) AS income,
         max(CASE WHEN trade_type = 1 THEN a END) AS outcome,
         max(CASE WHEN trade_type = 0 THEN t END) AS income_tm,
         max(CASE WHEN trade_type = 1 THEN t END) AS outcome_tm
  FROM m GROUP BY userid
), l AS (SELECT userid, max(loan_time) AS loan_time FROM loan_time GROUP BY userid)
SELECT p.userid, income, outcome, income_tm, outcome_tm, l.loan_time,
       income_tm + outcome_tm - 2 * l.loan_time AS f2
FROM p LEFT JOIN l ON p.userid = l.userid
