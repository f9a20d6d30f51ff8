-- Per user with a loan time: events per table and those dated after the loan time.
WITH l AS (SELECT userid, max(loan_time) AS lt FROM loan_time WHERE loan_time IS NOT NULL GROUP BY userid),
b AS (SELECT l.userid, count(e.userid) AS n, count(*) FILTER (WHERE e.tm_encode_3 > 0 AND e.tm_encode_3 > l.lt) AS a
      FROM l LEFT JOIN bill_detail e ON l.userid = e.userid GROUP BY l.userid),
w AS (SELECT l.userid, count(e.userid) AS n, count(*) FILTER (WHERE e.tm_encode_2 > 0 AND e.tm_encode_2 > l.lt) AS a
      FROM l LEFT JOIN browse_history e ON l.userid = e.userid GROUP BY l.userid),
k AS (SELECT l.userid, count(e.userid) AS n, count(*) FILTER (WHERE e.tm_encode > 0 AND e.tm_encode > l.lt) AS a
      FROM l LEFT JOIN bank_detail e ON l.userid = e.userid GROUP BY l.userid)
SELECT l.userid, b.n::BIGINT AS bills, b.a::BIGINT AS bills_after, w.n::BIGINT AS browse, w.a::BIGINT AS browse_after,
       k.n::BIGINT AS bank, k.a::BIGINT AS bank_after
FROM l JOIN b ON l.userid = b.userid JOIN w ON l.userid = w.userid JOIN k ON l.userid = k.userid
