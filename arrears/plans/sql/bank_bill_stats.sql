-- Per bank: bills, distinct users, credit limit max and mean, repay_state 1 share.
SELECT bank_id, count(*)::BIGINT AS bills, count(DISTINCT userid)::BIGINT AS users,
       max(credit_limit) AS max_credit_limit, avg(credit_limit) AS mean_credit_limit,
       CASE WHEN count(repay_state) > 0 THEN (count(*) FILTER (WHERE repay_state = 1))::DOUBLE / count(repay_state) END AS state1_share
FROM bill_detail WHERE bank_id IS NOT NULL GROUP BY bank_id
