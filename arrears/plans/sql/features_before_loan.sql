-- Floored bill maxima, latest bill time and browse sum from events up to each user's loan time.
WITH l AS (SELECT userid, max(loan_time) AS loan_time FROM loan_time WHERE loan_time IS NOT NULL GROUP BY userid),
b AS (SELECT l.userid, max(e.tm_encode_3) AS tm, max(e.credit_limit) AS cl, max(e.avaliable_balance) AS ab, max(e.minimun_repay) AS mr
      FROM l JOIN bill_detail e ON l.userid = e.userid WHERE e.tm_encode_3 > 0 AND e.tm_encode_3 <= l.loan_time GROUP BY l.userid),
v AS (SELECT l.userid, sum(e.browse_data::BIGINT) AS bd
      FROM l JOIN browse_history e ON l.userid = e.userid WHERE e.tm_encode_2 <= l.loan_time GROUP BY l.userid)
SELECT l.userid, l.loan_time, b.tm AS tm_encode_3,
       greatest(coalesce(b.cl, 0.0), 0.0) AS credit_limit, greatest(coalesce(b.ab, 0.0), 0.0) AS avaliable_balance,
       greatest(coalesce(b.mr, 0.0), 0.0) AS minimun_repay, coalesce(v.bd, 0)::BIGINT AS browse_data,
       l.loan_time - b.tm AS time
FROM l LEFT JOIN b ON l.userid = b.userid LEFT JOIN v ON l.userid = v.userid
