-- Users with test rows and either train rows or a label.
WITH r AS (SELECT userid, split FROM user_info UNION ALL SELECT userid, split FROM bill_detail
           UNION ALL SELECT userid, split FROM browse_history UNION ALL SELECT userid, split FROM bank_detail
           UNION ALL SELECT userid, split FROM loan_time),
g AS (SELECT userid, count(*) FILTER (WHERE split = 'train')::BIGINT AS train_rows,
             count(*) FILTER (WHERE split = 'test')::BIGINT AS test_rows FROM r GROUP BY userid)
SELECT userid, train_rows, test_rows, userid IN (SELECT userid FROM overdue) AS labelled
FROM g WHERE test_rows > 0 AND (train_rows > 0 OR userid IN (SELECT userid FROM overdue))
