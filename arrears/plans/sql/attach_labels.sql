-- Zeros-rule gap features of labelled users, paired with each distinct label.
WITH wd AS (
WITH k AS (SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history UNION SELECT userid FROM loan_time),
b AS (SELECT userid,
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
  FROM bill_detail GROUP BY userid),
v AS (SELECT userid, coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS browse_data, coalesce(sum(browse_tag::BIGINT), 0)::BIGINT AS browse_tag FROM browse_history GROUP BY userid),
p AS (SELECT userid, coalesce(sex, 0) AS sex, coalesce(occupation, 0) AS occupation, coalesce(education, 0) AS education, coalesce(marriage, 0) AS marriage, coalesce(household, 0) AS household,
             row_number() OVER (PARTITION BY userid ORDER BY coalesce(sex, 0) DESC, coalesce(occupation, 0) DESC, coalesce(education, 0) DESC, coalesce(marriage, 0) DESC, coalesce(household, 0) DESC) AS rn FROM user_info),
l AS (SELECT userid, max(loan_time) AS loan_time FROM loan_time GROUP BY userid)
SELECT k.userid, b.tm_encode_3,
       coalesce(b.bank_id, 0) AS bank_id,
       coalesce(b.prior_account, 0) AS prior_account,
       coalesce(b.prior_repay, 0) AS prior_repay,
       coalesce(b.credit_limit, 0) AS credit_limit,
       coalesce(b.account_balance, 0) AS account_balance,
       coalesce(b.minimun_repay, 0) AS minimun_repay,
       coalesce(b.consume_count, 0) AS consume_count,
       coalesce(b.account, 0) AS account,
       coalesce(b.adjust_account, 0) AS adjust_account,
       coalesce(b.circulated_interest, 0) AS circulated_interest,
       coalesce(b.avaliable_balance, 0) AS avaliable_balance,
       coalesce(b.cash_limit, 0) AS cash_limit,
       coalesce(b.repay_state, 0) AS repay_state,
       coalesce(v.browse_data, 0)::BIGINT AS browse_data, coalesce(v.browse_tag, 0)::BIGINT AS browse_tag,
       coalesce(p.sex, 0)::INTEGER AS sex, coalesce(p.occupation, 0)::INTEGER AS occupation, coalesce(p.education, 0)::INTEGER AS education, coalesce(p.marriage, 0)::INTEGER AS marriage, coalesce(p.household, 0)::INTEGER AS household, l.loan_time
FROM k LEFT JOIN b ON k.userid = b.userid LEFT JOIN v ON k.userid = v.userid
LEFT JOIN p ON k.userid = p.userid AND p.rn = 1 LEFT JOIN l ON k.userid = l.userid
)
SELECT wd.userid, o.label, wd.loan_time - wd.tm_encode_3 AS time,
       wd.avaliable_balance - wd.prior_account - wd.adjust_account - wd.account AS f3,
       wd.browse_data - wd.avaliable_balance AS f4
FROM wd JOIN (SELECT DISTINCT userid, label FROM overdue) o ON wd.userid = o.userid
