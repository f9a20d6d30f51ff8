-- Accepted raw bill records as typed rows.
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
  END AS reason FROM recs)
SELECT file_name, line_no, rec_no, userid_text::BIGINT AS userid, try_cast(nullif(string_split(payload, ',')[1], '') AS BIGINT) AS tm_encode_3, try_cast(nullif(string_split(payload, ',')[2], '') AS INTEGER) AS bank_id, try_cast(nullif(string_split(payload, ',')[3], '') AS DOUBLE) AS prior_account, try_cast(nullif(string_split(payload, ',')[4], '') AS DOUBLE) AS prior_repay, try_cast(nullif(string_split(payload, ',')[5], '') AS DOUBLE) AS credit_limit, try_cast(nullif(string_split(payload, ',')[6], '') AS DOUBLE) AS account_balance, try_cast(nullif(string_split(payload, ',')[7], '') AS DOUBLE) AS minimun_repay, try_cast(nullif(string_split(payload, ',')[8], '') AS INTEGER) AS consume_count, try_cast(nullif(string_split(payload, ',')[9], '') AS DOUBLE) AS account, try_cast(nullif(string_split(payload, ',')[10], '') AS DOUBLE) AS adjust_account, try_cast(nullif(string_split(payload, ',')[11], '') AS DOUBLE) AS circulated_interest, try_cast(nullif(string_split(payload, ',')[12], '') AS DOUBLE) AS avaliable_balance, try_cast(nullif(string_split(payload, ',')[13], '') AS DOUBLE) AS cash_limit, try_cast(nullif(string_split(payload, ',')[14], '') AS INTEGER) AS repay_state FROM checked WHERE source = 'bill' AND reason IS NULL
