-- Rows and null (or NaN) cells per column of every typed input table.
SELECT 'user_info' AS table_name, 'userid' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE userid IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'user_info' AS table_name, 'sex' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE sex IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'user_info' AS table_name, 'occupation' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE occupation IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'user_info' AS table_name, 'education' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE education IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'user_info' AS table_name, 'marriage' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE marriage IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'user_info' AS table_name, 'household' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE household IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'user_info' AS table_name, 'split' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE split IS NULL))::BIGINT AS nulls FROM user_info
UNION ALL
SELECT 'bill_detail' AS table_name, 'userid' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE userid IS NULL))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'tm_encode_3' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE tm_encode_3 IS NULL))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'bank_id' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE bank_id IS NULL))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'prior_account' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE prior_account IS NULL OR isnan(prior_account)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'prior_repay' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE prior_repay IS NULL OR isnan(prior_repay)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'credit_limit' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE credit_limit IS NULL OR isnan(credit_limit)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'account_balance' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE account_balance IS NULL OR isnan(account_balance)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'minimun_repay' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE minimun_repay IS NULL OR isnan(minimun_repay)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'consume_count' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE consume_count IS NULL))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'account' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE account IS NULL OR isnan(account)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'adjust_account' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE adjust_account IS NULL OR isnan(adjust_account)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'circulated_interest' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE circulated_interest IS NULL OR isnan(circulated_interest)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'avaliable_balance' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE avaliable_balance IS NULL OR isnan(avaliable_balance)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'cash_limit' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE cash_limit IS NULL OR isnan(cash_limit)))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'repay_state' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE repay_state IS NULL))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'bill_detail' AS table_name, 'split' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE split IS NULL))::BIGINT AS nulls FROM bill_detail
UNION ALL
SELECT 'browse_history' AS table_name, 'userid' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE userid IS NULL))::BIGINT AS nulls FROM browse_history
UNION ALL
SELECT 'browse_history' AS table_name, 'tm_encode_2' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE tm_encode_2 IS NULL))::BIGINT AS nulls FROM browse_history
UNION ALL
SELECT 'browse_history' AS table_name, 'browse_data' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE browse_data IS NULL))::BIGINT AS nulls FROM browse_history
UNION ALL
SELECT 'browse_history' AS table_name, 'browse_tag' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE browse_tag IS NULL))::BIGINT AS nulls FROM browse_history
UNION ALL
SELECT 'browse_history' AS table_name, 'split' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE split IS NULL))::BIGINT AS nulls FROM browse_history
UNION ALL
SELECT 'bank_detail' AS table_name, 'userid' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE userid IS NULL))::BIGINT AS nulls FROM bank_detail
UNION ALL
SELECT 'bank_detail' AS table_name, 'tm_encode' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE tm_encode IS NULL))::BIGINT AS nulls FROM bank_detail
UNION ALL
SELECT 'bank_detail' AS table_name, 'trade_type' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE trade_type IS NULL))::BIGINT AS nulls FROM bank_detail
UNION ALL
SELECT 'bank_detail' AS table_name, 'trade_amount' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE trade_amount IS NULL OR isnan(trade_amount)))::BIGINT AS nulls FROM bank_detail
UNION ALL
SELECT 'bank_detail' AS table_name, 'salary_tag' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE salary_tag IS NULL))::BIGINT AS nulls FROM bank_detail
UNION ALL
SELECT 'bank_detail' AS table_name, 'split' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE split IS NULL))::BIGINT AS nulls FROM bank_detail
UNION ALL
SELECT 'loan_time' AS table_name, 'userid' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE userid IS NULL))::BIGINT AS nulls FROM loan_time
UNION ALL
SELECT 'loan_time' AS table_name, 'loan_time' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE loan_time IS NULL))::BIGINT AS nulls FROM loan_time
UNION ALL
SELECT 'loan_time' AS table_name, 'split' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE split IS NULL))::BIGINT AS nulls FROM loan_time
UNION ALL
SELECT 'overdue' AS table_name, 'userid' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE userid IS NULL))::BIGINT AS nulls FROM overdue
UNION ALL
SELECT 'overdue' AS table_name, 'label' AS column_name, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE label IS NULL))::BIGINT AS nulls FROM overdue
