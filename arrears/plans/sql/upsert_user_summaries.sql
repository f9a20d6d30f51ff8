-- The summary the batch upserts must reach: computed from all bill and browse rows at once.
WITH k AS (SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history),
b AS (SELECT userid, max(CASE WHEN tm_encode_3 > 0 THEN tm_encode_3 END) AS tm, max(credit_limit) AS cl FROM bill_detail GROUP BY userid),
v AS (SELECT userid, count(*) AS n, coalesce(sum(browse_data::BIGINT), 0) AS bd FROM browse_history GROUP BY userid)
SELECT k.userid, b.tm AS tm_encode_3, greatest(coalesce(b.cl, 0.0), 0.0) AS credit_limit,
       coalesce(v.n, 0)::BIGINT AS browse_rows, coalesce(v.bd, 0)::BIGINT AS browse_data
FROM k LEFT JOIN b ON k.userid = b.userid LEFT JOIN v ON k.userid = v.userid
