-- The first five profile rows in key order, nulls first.
SELECT (row_number() OVER (ORDER BY userid, sex NULLS FIRST, occupation NULLS FIRST, education NULLS FIRST,
        marriage NULLS FIRST, household NULLS FIRST, split NULLS FIRST))::INTEGER AS row_no,
       userid, sex, occupation, education, marriage, household, split
FROM user_info
ORDER BY row_no LIMIT 5
