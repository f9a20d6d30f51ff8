-- Overdue rate per level of each profile code.
WITH p AS (
  SELECT DISTINCT userid, column_name, level FROM (
    SELECT userid, 'sex' AS column_name, sex AS level FROM user_info
    UNION ALL SELECT userid, 'occupation', occupation FROM user_info
    UNION ALL SELECT userid, 'education', education FROM user_info
    UNION ALL SELECT userid, 'marriage', marriage FROM user_info
    UNION ALL SELECT userid, 'household', household FROM user_info
  ) WHERE level IS NOT NULL
), l AS (SELECT userid, max(label) AS label FROM overdue GROUP BY userid)
SELECT column_name, level, count(*)::BIGINT AS users, count(l.label)::BIGINT AS labelled,
       count(*) FILTER (WHERE l.label = 1)::BIGINT AS positives,
       CASE WHEN count(l.label) > 0 THEN (count(*) FILTER (WHERE l.label = 1))::DOUBLE / count(l.label) END AS rate
FROM p LEFT JOIN l ON p.userid = l.userid
GROUP BY column_name, level
