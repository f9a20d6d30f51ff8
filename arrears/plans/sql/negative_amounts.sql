-- Negative cells per amount column and users whose non-null values are all negative.
SELECT 'prior_account' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE prior_account < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(prior_account) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'prior_repay' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE prior_repay < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(prior_repay) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'credit_limit' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE credit_limit < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(credit_limit) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'account_balance' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE account_balance < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(account_balance) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'minimun_repay' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE minimun_repay < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(minimun_repay) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'account' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE account < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(account) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'adjust_account' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE adjust_account < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(adjust_account) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'circulated_interest' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE circulated_interest < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(circulated_interest) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'avaliable_balance' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE avaliable_balance < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(avaliable_balance) < 0))::BIGINT AS users_all_negative
UNION ALL
SELECT 'cash_limit' AS column_name,
  (SELECT count(*) FROM bill_detail WHERE cash_limit < 0)::BIGINT AS negative_rows,
  (SELECT count(*) FROM (SELECT userid FROM bill_detail GROUP BY userid HAVING max(cash_limit) < 0))::BIGINT AS users_all_negative
