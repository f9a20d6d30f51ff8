-- Rows, distinct rows, distinct users, users with conflicting rows and null cells per table.
SELECT 'user_info' AS table_name, (SELECT count(*) FROM user_info)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM user_info))::BIGINT AS distinct_rows,
  (SELECT count(DISTINCT userid) FROM user_info)::BIGINT AS distinct_userids,
  (SELECT count(*) FROM (SELECT userid FROM (SELECT DISTINCT * FROM user_info) GROUP BY userid HAVING count(*) >= 2))::BIGINT AS conflicting_users,
  (SELECT (count(*) - count(userid)) + (count(*) - count(sex)) + (count(*) - count(occupation)) + (count(*) - count(education)) + (count(*) - count(marriage)) + (count(*) - count(household)) + (count(*) - count(split)) FROM user_info)::BIGINT AS null_cells
UNION ALL
SELECT 'bill_detail' AS table_name, (SELECT count(*) FROM bill_detail)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bill_detail))::BIGINT AS distinct_rows,
  (SELECT count(DISTINCT userid) FROM bill_detail)::BIGINT AS distinct_userids,
  (SELECT count(*) FROM (SELECT userid FROM (SELECT DISTINCT * FROM bill_detail) GROUP BY userid HAVING count(*) >= 2))::BIGINT AS conflicting_users,
  (SELECT (count(*) - count(userid)) + (count(*) - count(tm_encode_3)) + (count(*) - count(bank_id)) + (count(*) - count(prior_account)) + (count(*) - count(prior_repay)) + (count(*) - count(credit_limit)) + (count(*) - count(account_balance)) + (count(*) - count(minimun_repay)) + (count(*) - count(consume_count)) + (count(*) - count(account)) + (count(*) - count(adjust_account)) + (count(*) - count(circulated_interest)) + (count(*) - count(avaliable_balance)) + (count(*) - count(cash_limit)) + (count(*) - count(repay_state)) + (count(*) - count(split)) FROM bill_detail)::BIGINT AS null_cells
UNION ALL
SELECT 'browse_history' AS table_name, (SELECT count(*) FROM browse_history)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM browse_history))::BIGINT AS distinct_rows,
  (SELECT count(DISTINCT userid) FROM browse_history)::BIGINT AS distinct_userids,
  (SELECT count(*) FROM (SELECT userid FROM (SELECT DISTINCT * FROM browse_history) GROUP BY userid HAVING count(*) >= 2))::BIGINT AS conflicting_users,
  (SELECT (count(*) - count(userid)) + (count(*) - count(tm_encode_2)) + (count(*) - count(browse_data)) + (count(*) - count(browse_tag)) + (count(*) - count(split)) FROM browse_history)::BIGINT AS null_cells
UNION ALL
SELECT 'bank_detail' AS table_name, (SELECT count(*) FROM bank_detail)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_detail))::BIGINT AS distinct_rows,
  (SELECT count(DISTINCT userid) FROM bank_detail)::BIGINT AS distinct_userids,
  (SELECT count(*) FROM (SELECT userid FROM (SELECT DISTINCT * FROM bank_detail) GROUP BY userid HAVING count(*) >= 2))::BIGINT AS conflicting_users,
  (SELECT (count(*) - count(userid)) + (count(*) - count(tm_encode)) + (count(*) - count(trade_type)) + (count(*) - count(trade_amount)) + (count(*) - count(salary_tag)) + (count(*) - count(split)) FROM bank_detail)::BIGINT AS null_cells
UNION ALL
SELECT 'loan_time' AS table_name, (SELECT count(*) FROM loan_time)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_time))::BIGINT AS distinct_rows,
  (SELECT count(DISTINCT userid) FROM loan_time)::BIGINT AS distinct_userids,
  (SELECT count(*) FROM (SELECT userid FROM (SELECT DISTINCT * FROM loan_time) GROUP BY userid HAVING count(*) >= 2))::BIGINT AS conflicting_users,
  (SELECT (count(*) - count(userid)) + (count(*) - count(loan_time)) + (count(*) - count(split)) FROM loan_time)::BIGINT AS null_cells
UNION ALL
SELECT 'overdue' AS table_name, (SELECT count(*) FROM overdue)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM overdue))::BIGINT AS distinct_rows,
  (SELECT count(DISTINCT userid) FROM overdue)::BIGINT AS distinct_userids,
  (SELECT count(*) FROM (SELECT userid FROM (SELECT DISTINCT * FROM overdue) GROUP BY userid HAVING count(*) >= 2))::BIGINT AS conflicting_users,
  (SELECT (count(*) - count(userid)) + (count(*) - count(label)) FROM overdue)::BIGINT AS null_cells
