-- Distinct labels of users with browse rows, with their browse row count and sum.
WITH v AS (SELECT userid, count(*)::BIGINT AS browse_rows, coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS browse_data FROM browse_history GROUP BY userid)
SELECT o.userid, o.label, v.browse_rows, v.browse_data FROM (SELECT DISTINCT userid, label FROM overdue) o JOIN v ON o.userid = v.userid
