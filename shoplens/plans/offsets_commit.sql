-- Next offset per partition after reading from the saved starts.
WITH parts AS (
  SELECT partition_id, max(log_offset) + 1 AS log_end FROM message_log WHERE topic = 'contacts' GROUP BY partition_id
), saved AS (
  SELECT partition_id, arg_max(next_offset, commit_seq) AS next_offset FROM offset_ledger
  WHERE consumer_group = 'ingest-main' AND topic = 'contacts' GROUP BY partition_id
), starts AS (
  SELECT p.partition_id, coalesce(s.next_offset, 0)::BIGINT AS start_offset, p.log_end
  FROM parts p LEFT JOIN saved s ON p.partition_id = s.partition_id
)
SELECT 'ingest-main' AS consumer_group, 'contacts' AS topic, m.partition_id, (max(m.log_offset) + 1)::BIGINT AS next_offset FROM message_log m JOIN starts s ON m.partition_id = s.partition_id WHERE m.topic = 'contacts' AND m.log_offset >= s.start_offset GROUP BY m.partition_id
