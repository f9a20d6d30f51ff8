-- Per user in browse or bill rows: browse sum minus the largest minimum repayment.
WITH k AS (SELECT userid FROM browse_history UNION SELECT userid FROM bill_detail),
v AS (SELECT userid, coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS browse_data FROM browse_history GROUP BY userid),
b AS (SELECT userid, max(minimun_repay) AS minimun_repay FROM bill_detail GROUP BY userid)
SELECT k.userid, v.browse_data, b.minimun_repay, v.browse_data - b.minimun_repay AS f4_alt
FROM k LEFT JOIN v ON k.userid = v.userid LEFT JOIN b ON k.userid = b.userid
