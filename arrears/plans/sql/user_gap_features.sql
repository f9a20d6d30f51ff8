-- Per feature row (profile x loan rows multiplied): time gap, net balance, browsing gap.
WITH k AS (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM loan_time),
b AS (SELECT userid, max(tm_encode_3) AS tm, max(avaliable_balance) AS ab, max(prior_account) AS pa,
             max(adjust_account) AS aa, max(account) AS ac FROM bill_detail GROUP BY userid),
v AS (SELECT userid, coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS bd FROM browse_history GROUP BY userid)
SELECT k.userid, l.loan_time - b.tm AS time, b.ab - b.pa - b.aa - b.ac AS f3, v.bd - b.ab AS f4
FROM k LEFT JOIN user_info p ON k.userid = p.userid LEFT JOIN b ON k.userid = b.userid
LEFT JOIN v ON k.userid = v.userid LEFT JOIN loan_time l ON k.userid = l.userid
