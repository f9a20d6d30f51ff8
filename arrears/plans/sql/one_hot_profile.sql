-- One indicator per user and fitted level of the profile codes and the user's largest repay state.
WITH lv AS (
  SELECT DISTINCT column_name, level FROM (
    SELECT 'sex' AS column_name, sex AS level FROM user_info UNION ALL SELECT 'occupation', occupation FROM user_info
    UNION ALL SELECT 'education', education FROM user_info UNION ALL SELECT 'marriage', marriage FROM user_info
    UNION ALL SELECT 'household', household FROM user_info UNION ALL SELECT 'repay_state', repay_state FROM bill_detail
  ) WHERE level IS NOT NULL),
u AS (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail),
codes AS (
  SELECT DISTINCT userid, column_name, level FROM (
    SELECT userid, 'sex' AS column_name, sex AS level FROM user_info UNION ALL SELECT userid, 'occupation', occupation FROM user_info
    UNION ALL SELECT userid, 'education', education FROM user_info UNION ALL SELECT userid, 'marriage', marriage FROM user_info
    UNION ALL SELECT userid, 'household', household FROM user_info
    UNION ALL SELECT userid, 'repay_state', max(repay_state) FROM bill_detail GROUP BY userid
  ) WHERE level IS NOT NULL)
SELECT u.userid, lv.column_name || '#' || lv.level::VARCHAR AS dummy_name,
       (CASE WHEN c.userid IS NULL THEN 0 ELSE 1 END)::INTEGER AS value
FROM u CROSS JOIN lv LEFT JOIN codes c ON c.userid = u.userid AND c.column_name = lv.column_name AND c.level = lv.level
