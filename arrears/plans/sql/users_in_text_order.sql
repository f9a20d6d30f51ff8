-- Rank of every user's decimal key text in character order.
WITH u AS (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM loan_time)
SELECT userid, (row_number() OVER (ORDER BY abs(userid)::VARCHAR))::BIGINT AS text_rank FROM u
