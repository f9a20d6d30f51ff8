-- The 23-column wide table from accepted raw records: one zero-filled row per user.
WITH recs AS (
  SELECT file_name, line_no, rec_no::INTEGER AS rec_no, split_part(file_name, '_', 1) AS source, record,
         split_part(record, ',', 1) AS userid_text,
         CASE WHEN strpos(record, ',') > 0 THEN substr(record, strpos(record, ',') + 1) END AS payload
  FROM (SELECT file_name, line_no, unnest(r) AS record, unnest(generate_series(1, len(r))) AS rec_no
        FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r\f\n]+') AS r FROM raw_records))),
checked AS (SELECT *, CASE WHEN source IN ('bank', 'usersID', 'overdue') THEN NULL
  WHEN NOT (regexp_full_match(userid_text, '[+-]?[0-9]+') AND try_cast(userid_text AS BIGINT) IS NOT NULL) THEN 'bad_key'
  WHEN source = 'user' AND coalesce(len(string_split(payload, ',')), 0) <> 5 THEN 'field_count'
  WHEN source = 'bill' AND coalesce(len(string_split(payload, ',')), 0) <> 14 THEN 'field_count'
  WHEN source = 'browse' AND coalesce(len(string_split(payload, ',')), 0) <> 3 THEN 'field_count'
  WHEN source = 'loan' AND coalesce(len(string_split(payload, ',')), 0) <> 1 THEN 'field_count'
  WHEN source = 'user' AND ((string_split(payload, ',')[1] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[1], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[1] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[2] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[2], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[2] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[3] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[3], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[3] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[4] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[4], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[4] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[5] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[5], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[5] AS INTEGER) IS NOT NULL))) THEN 'bad_number'
  WHEN source = 'bill' AND ((string_split(payload, ',')[1] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[1], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[1] AS BIGINT) IS NOT NULL)) OR (string_split(payload, ',')[2] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[2], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[2] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[3] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[4] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[5] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[6] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[7] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[8] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[8], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[8] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[9] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[10] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[11] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[12] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[13] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) OR (string_split(payload, ',')[14] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[14], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[14] AS INTEGER) IS NOT NULL))) THEN 'bad_number'
  WHEN source = 'browse' AND ((string_split(payload, ',')[1] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[1], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[1] AS BIGINT) IS NOT NULL)) OR (string_split(payload, ',')[2] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[2], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[2] AS INTEGER) IS NOT NULL)) OR (string_split(payload, ',')[3] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[3], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[3] AS INTEGER) IS NOT NULL))) THEN 'bad_number'
  WHEN source = 'loan' AND ((string_split(payload, ',')[1] <> '' AND NOT (regexp_full_match(string_split(payload, ',')[1], '[+-]?[0-9]+') AND try_cast(string_split(payload, ',')[1] AS BIGINT) IS NOT NULL))) THEN 'bad_number'
  END AS reason FROM recs),
rbill AS (SELECT userid_text::BIGINT AS userid, try_cast(nullif(string_split(payload, ',')[1], '') AS BIGINT) AS tm_encode_3, try_cast(nullif(string_split(payload, ',')[2], '') AS INTEGER) AS bank_id, try_cast(nullif(string_split(payload, ',')[3], '') AS DOUBLE) AS prior_account, try_cast(nullif(string_split(payload, ',')[4], '') AS DOUBLE) AS prior_repay, try_cast(nullif(string_split(payload, ',')[5], '') AS DOUBLE) AS credit_limit, try_cast(nullif(string_split(payload, ',')[6], '') AS DOUBLE) AS account_balance, try_cast(nullif(string_split(payload, ',')[7], '') AS DOUBLE) AS minimun_repay, try_cast(nullif(string_split(payload, ',')[8], '') AS INTEGER) AS consume_count, try_cast(nullif(string_split(payload, ',')[9], '') AS DOUBLE) AS account, try_cast(nullif(string_split(payload, ',')[10], '') AS DOUBLE) AS adjust_account, try_cast(nullif(string_split(payload, ',')[11], '') AS DOUBLE) AS circulated_interest, try_cast(nullif(string_split(payload, ',')[12], '') AS DOUBLE) AS avaliable_balance, try_cast(nullif(string_split(payload, ',')[13], '') AS DOUBLE) AS cash_limit, try_cast(nullif(string_split(payload, ',')[14], '') AS INTEGER) AS repay_state FROM checked WHERE source = 'bill' AND reason IS NULL),
rbrowse AS (SELECT userid_text::BIGINT AS userid, try_cast(nullif(string_split(payload, ',')[1], '') AS BIGINT) AS tm_encode_2, try_cast(nullif(string_split(payload, ',')[2], '') AS INTEGER) AS browse_data, try_cast(nullif(string_split(payload, ',')[3], '') AS INTEGER) AS browse_tag FROM checked WHERE source = 'browse' AND reason IS NULL),
ruser AS (SELECT userid_text::BIGINT AS userid, try_cast(nullif(string_split(payload, ',')[1], '') AS INTEGER) AS sex, try_cast(nullif(string_split(payload, ',')[2], '') AS INTEGER) AS occupation, try_cast(nullif(string_split(payload, ',')[3], '') AS INTEGER) AS education, try_cast(nullif(string_split(payload, ',')[4], '') AS INTEGER) AS marriage, try_cast(nullif(string_split(payload, ',')[5], '') AS INTEGER) AS household FROM checked WHERE source = 'user' AND reason IS NULL),
rloan AS (SELECT userid_text::BIGINT AS userid, try_cast(nullif(string_split(payload, ',')[1], '') AS BIGINT) AS loan_time FROM checked WHERE source = 'loan' AND reason IS NULL),
wd AS (
SELECT * FROM (WITH k AS (SELECT DISTINCT userid_text::BIGINT AS userid FROM checked WHERE reason IS NULL AND source NOT IN ('bank', 'usersID', 'overdue')),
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
  FROM rbill GROUP BY userid),
v AS (SELECT userid, coalesce(sum(browse_data::BIGINT), 0)::BIGINT AS browse_data, coalesce(sum(browse_tag::BIGINT), 0)::BIGINT AS browse_tag FROM rbrowse GROUP BY userid),
p AS (SELECT userid, coalesce(sex, 0) AS sex, coalesce(occupation, 0) AS occupation, coalesce(education, 0) AS education, coalesce(marriage, 0) AS marriage, coalesce(household, 0) AS household,
             row_number() OVER (PARTITION BY userid ORDER BY coalesce(sex, 0) DESC, coalesce(occupation, 0) DESC, coalesce(education, 0) DESC, coalesce(marriage, 0) DESC, coalesce(household, 0) DESC) AS rn FROM ruser),
l AS (SELECT userid, max(loan_time) AS loan_time FROM rloan GROUP BY userid)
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
LEFT JOIN p ON k.userid = p.userid AND p.rn = 1 LEFT JOIN l ON k.userid = l.userid))
SELECT * FROM wd
