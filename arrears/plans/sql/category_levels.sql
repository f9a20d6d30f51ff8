-- Distinct non-null codes of each categorical column, ranked, with the indicator name.
WITH lv AS (
  SELECT DISTINCT column_name, level FROM (
    SELECT 'sex' AS column_name, sex AS level FROM user_info
    UNION ALL SELECT 'occupation', occupation FROM user_info
    UNION ALL SELECT 'education', education FROM user_info
    UNION ALL SELECT 'marriage', marriage FROM user_info
    UNION ALL SELECT 'household', household FROM user_info
    UNION ALL SELECT 'repay_state', repay_state FROM bill_detail
  ) WHERE level IS NOT NULL
)
SELECT column_name, level::INTEGER AS level,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS position,
       column_name || '#' || level::VARCHAR AS dummy_name
FROM lv
