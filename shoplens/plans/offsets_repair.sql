-- Saved starts reset to 0 when past the end of the log.
WITH parts AS (
  SELECT partition_id, max(log_offset) + 1 AS log_end FROM message_log WHERE topic = 'contacts' GROUP BY partition_id
), saved AS (
  SELECT partition_id, arg_max(next_offset, commit_seq) AS next_offset FROM offset_ledger
  WHERE consumer_group = 'ingest-audit' AND topic = 'contacts' GROUP BY partition_id
), starts AS (
  SELECT p.partition_id, coalesce(s.next_offset, 0)::BIGINT AS start_offset, p.log_end
  FROM parts p LEFT JOIN saved s ON p.partition_id = s.partition_id
)
SELECT partition_id, CASE WHEN start_offset > log_end THEN 0 ELSE start_offset END::BIGINT AS start_offset, log_end::BIGINT AS log_end, start_offset > log_end AS was_reset FROM starts
