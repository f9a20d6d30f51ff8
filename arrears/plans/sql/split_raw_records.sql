-- Raw lines split on white space into records tagged with source, key text and payload.
WITH recs AS (
  SELECT file_name, line_no, rec_no::INTEGER AS rec_no, split_part(file_name, '_', 1) AS source, record,
         split_part(record, ',', 1) AS userid_text,
         CASE WHEN strpos(record, ',') > 0 THEN substr(record, strpos(record, ',') + 1) END AS payload
  FROM (SELECT file_name, line_no, unnest(r) AS record, unnest(generate_series(1, len(r))) AS rec_no
        FROM (SELECT file_name, line_no, regexp_extract_all(line, '[^ \t\r\f\n]+') AS r FROM raw_records)))
SELECT file_name, line_no, rec_no, source, userid_text, payload FROM recs
