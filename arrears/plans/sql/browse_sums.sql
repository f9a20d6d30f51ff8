-- Per user: browse rows and 64-bit sums of browse_data and browse_tag (0 when all null).
SELECT userid,
       count(*)::BIGINT AS browse_rows,
       coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS browse_data,
       coalesce(sum(browse_tag::BIGINT), 0)::BIGINT AS browse_tag
FROM browse_history
GROUP BY userid
