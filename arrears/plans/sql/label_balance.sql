-- Distinct labelled users per class and their share.
WITH d AS (SELECT DISTINCT userid, label FROM overdue)
SELECT label, count(*)::BIGINT AS users, count(*)::DOUBLE / (SELECT count(*) FROM d) AS share
FROM d GROUP BY label
