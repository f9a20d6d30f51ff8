-- Per user: latest positive bill time and every other bill column's maximum floored at 0.
SELECT userid,
       max(CASE WHEN tm_encode_3 > 0 THEN tm_encode_3 END) AS tm_encode_3,
       greatest(coalesce(max(bank_id), 0), 0) AS bank_id,
       greatest(coalesce(max(prior_account), 0), 0) AS prior_account,
       greatest(coalesce(max(prior_repay), 0), 0) AS prior_repay,
       greatest(coalesce(max(credit_limit), 0), 0) AS credit_limit,
       greatest(coalesce(max(account_balance), 0), 0) AS account_balance,
       greatest(coalesce(max(minimun_repay), 0), 0) AS minimun_repay,
       greatest(coalesce(max(consume_count), 0), 0) AS consume_count,
       greatest(coalesce(max(account), 0), 0) AS account,
       greatest(coalesce(max(adjust_account), 0), 0) AS adjust_account,
       greatest(coalesce(max(circulated_interest), 0), 0) AS circulated_interest,
       greatest(coalesce(max(avaliable_balance), 0), 0) AS avaliable_balance,
       greatest(coalesce(max(cash_limit), 0), 0) AS cash_limit,
       greatest(coalesce(max(repay_state), 0), 0) AS repay_state
FROM bill_detail
GROUP BY userid
