-- Per user: bills with a known repay state, those with state 1, and their share.
SELECT userid, count(repay_state)::BIGINT AS known_bills,
       count(*) FILTER (WHERE repay_state = 1)::BIGINT AS state1_bills,
       CASE WHEN count(repay_state) > 0 THEN (count(*) FILTER (WHERE repay_state = 1))::DOUBLE / count(repay_state) END AS share
FROM bill_detail GROUP BY userid
