-- Users of the feature sources without any label, and whether any of their rows is from a test file.
WITH u AS (SELECT userid, split FROM user_info UNION ALL SELECT userid, split FROM bill_detail
           UNION ALL SELECT userid, split FROM browse_history UNION ALL SELECT userid, split FROM loan_time)
SELECT userid, bool_or(split = 'test') AS in_test_file FROM u
WHERE userid NOT IN (SELECT userid FROM overdue) GROUP BY userid
