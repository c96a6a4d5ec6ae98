-- Rows and distinct provinces per partition province mod 7, empty partitions included.
WITH clicks AS (
WITH valid AS (
  SELECT string_split(line, ' ') AS f
  FROM ad_click_lines
  WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
)
SELECT f[1]::BIGINT AS ts, f[2] AS province, f[3] AS city, f[4] AS "user", f[5] AS ad FROM valid
)
, placed AS (SELECT (province::HUGEINT % 7)::INTEGER AS partition_id, province FROM clicks)
, agg AS (SELECT partition_id, count(*) AS n_rows, count(DISTINCT province) AS n_keys FROM placed GROUP BY partition_id)
SELECT r.range::INTEGER AS partition_id, coalesce(a.n_rows, 0)::BIGINT AS n_rows, coalesce(a.n_keys, 0)::BIGINT AS n_keys
FROM range(7) r LEFT JOIN agg a ON a.partition_id = r.range
