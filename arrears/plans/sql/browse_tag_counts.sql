-- Per user and browse tag: rows and the 64-bit sum of browse_data.
SELECT userid, browse_tag, count(*)::BIGINT AS browse_rows, coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS browse_data
FROM browse_history WHERE browse_tag IS NOT NULL
GROUP BY userid, browse_tag
