-- Position of every user in key order and its side of the labelled-user count.
WITH u AS (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM loan_time), r AS (SELECT userid, row_number() OVER (ORDER BY userid) AS position FROM u)
SELECT userid, position::BIGINT AS position,
       CASE WHEN position <= (SELECT count(DISTINCT userid) FROM overdue) THEN 'train' ELSE 'score' END AS part
FROM r
