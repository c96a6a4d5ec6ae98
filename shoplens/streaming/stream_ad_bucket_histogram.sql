-- Clicks per 2-second interval of click time and ad modulo ten.
WITH valid AS (
  SELECT string_split(line, ' ') AS f FROM ad_click_lines
  WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
), clicks AS (
  SELECT f[1]::BIGINT AS ts, f[2] AS province, f[5] AS ad FROM valid
)
SELECT to_timestamp((ts // 2000) * 2) AS batch_start, (ad::HUGEINT % 10)::INTEGER AS bucket, count(*)::BIGINT AS n FROM clicks GROUP BY 1, 2
