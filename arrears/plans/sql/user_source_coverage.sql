-- Users per combination of input tables they occur in.
WITH u AS (
  SELECT userid FROM user_info UNION SELECT userid FROM bill_detail UNION SELECT userid FROM browse_history
  UNION SELECT userid FROM bank_detail UNION SELECT userid FROM loan_time UNION SELECT userid FROM overdue
), f AS (
  SELECT u.userid,
    u.userid IN (SELECT userid FROM user_info) AS in_profile,
    u.userid IN (SELECT userid FROM bill_detail) AS in_bill,
    u.userid IN (SELECT userid FROM browse_history) AS in_browse,
    u.userid IN (SELECT userid FROM bank_detail) AS in_bank,
    u.userid IN (SELECT userid FROM loan_time) AS in_loan,
    u.userid IN (SELECT userid FROM overdue) AS labelled
  FROM u
)
SELECT in_profile, in_bill, in_browse, in_bank, in_loan, labelled, count(*)::BIGINT AS users
FROM f GROUP BY ALL
