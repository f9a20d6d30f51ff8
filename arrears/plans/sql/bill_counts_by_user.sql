-- Per user: bills, distinct bills, distinct banks, known bill time span, bills with time 0.
WITH d AS (SELECT userid, count(*) AS n FROM (SELECT DISTINCT * FROM bill_detail) GROUP BY userid)
SELECT b.userid, count(*)::BIGINT AS bills, any_value(d.n)::BIGINT AS distinct_bills,
       count(DISTINCT bank_id)::BIGINT AS banks,
       min(CASE WHEN tm_encode_3 > 0 THEN tm_encode_3 END) AS first_tm,
       max(CASE WHEN tm_encode_3 > 0 THEN tm_encode_3 END) AS last_tm,
       count(*) FILTER (WHERE tm_encode_3 = 0)::BIGINT AS unknown_tm_bills
FROM bill_detail b JOIN d ON b.userid = d.userid
GROUP BY b.userid
