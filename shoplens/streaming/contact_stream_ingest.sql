-- Valid contact records at or after the saved starts of ingest-main.
WITH parts AS (SELECT DISTINCT partition_id FROM message_log WHERE topic = 'contacts'), saved AS (SELECT partition_id, arg_max(next_offset, commit_seq) AS next_offset FROM offset_ledger WHERE consumer_group = 'ingest-main' AND topic = 'contacts' GROUP BY partition_id), starts AS (SELECT p.partition_id, coalesce(s.next_offset, 0) AS start_offset FROM parts p LEFT JOIN saved s ON p.partition_id = s.partition_id), recs AS (
  SELECT partition_id, log_offset, log_time, try(decode(msg_value)) AS v FROM message_log m WHERE topic = 'contacts' AND log_offset >= (SELECT start_offset FROM starts s WHERE s.partition_id = m.partition_id)
), f AS (
  SELECT *, string_split(v, chr(9)) AS f FROM recs WHERE v IS NOT NULL
), contacts AS (
  SELECT partition_id, log_offset, f[1] AS name, f[3]::INTEGER AS tag, f[2] AS payload,
         CASE WHEN f[3] = '0' THEN split_part(f[2], '#', 1) END AS city,
         CASE WHEN f[3] = '0' AND contains(f[2], '#') THEN substr(f[2], strpos(f[2], '#') + 1) END AS postcode,
         CASE WHEN f[3] = '1' THEN f[2] END AS phone, log_time
  FROM f WHERE len(f) = 3 AND f[1] <> '' AND f[3] IN ('0', '1')
)
SELECT partition_id, log_offset, name, tag, payload, city, postcode, phone, log_time FROM contacts
