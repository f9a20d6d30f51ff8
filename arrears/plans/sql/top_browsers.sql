-- The 100 users with the most browse rows and their share of all rows.
WITH c AS (SELECT userid, count(*) AS n FROM browse_history GROUP BY userid)
SELECT (row_number() OVER (ORDER BY n DESC, userid))::INTEGER AS rank, userid, n::BIGINT AS browse_rows,
       n::DOUBLE / (SELECT count(*) FROM browse_history) AS share
FROM c ORDER BY rank LIMIT 100
