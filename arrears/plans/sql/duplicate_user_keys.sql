-- Users occurring in two or more rows of a per-user table, with distinct row counts.
SELECT 'user_info' AS table_name, a.userid, a.rows, d.distinct_rows FROM
  (SELECT userid, count(*)::BIGINT AS rows FROM user_info GROUP BY userid HAVING count(*) >= 2) a
  JOIN (SELECT userid, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM user_info) GROUP BY userid) d ON a.userid = d.userid
UNION ALL
SELECT 'loan_time' AS table_name, a.userid, a.rows, d.distinct_rows FROM
  (SELECT userid, count(*)::BIGINT AS rows FROM loan_time GROUP BY userid HAVING count(*) >= 2) a
  JOIN (SELECT userid, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM loan_time) GROUP BY userid) d ON a.userid = d.userid
UNION ALL
SELECT 'overdue' AS table_name, a.userid, a.rows, d.distinct_rows FROM
  (SELECT userid, count(*)::BIGINT AS rows FROM overdue GROUP BY userid HAVING count(*) >= 2) a
  JOIN (SELECT userid, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM overdue) GROUP BY userid) d ON a.userid = d.userid
