-- Per user: the maximum of every bill column, each taken separately.
SELECT userid, max(tm_encode_3) AS tm_encode_3, max(bank_id) AS bank_id,
       max(prior_account) AS prior_account, max(prior_repay) AS prior_repay,
       max(credit_limit) AS credit_limit, max(account_balance) AS account_balance,
       max(minimun_repay) AS minimun_repay, max(consume_count) AS consume_count,
       max(account) AS account, max(adjust_account) AS adjust_account,
       max(circulated_interest) AS circulated_interest, max(avaliable_balance) AS avaliable_balance,
       max(cash_limit) AS cash_limit, max(repay_state) AS repay_state
FROM bill_detail
GROUP BY userid
