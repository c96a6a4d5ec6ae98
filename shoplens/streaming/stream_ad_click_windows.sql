-- Clicks per ad in 6-second event-time windows starting every 3 seconds.
WITH valid AS (
  SELECT string_split(line, ' ') AS f FROM ad_click_lines
  WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
), clicks AS (
  SELECT f[1]::BIGINT AS ts, f[2] AS province, f[5] AS ad FROM valid
)
, starts AS (SELECT ad, (ts // 3000) * 3 AS s FROM clicks)
, pairs AS (SELECT ad, s AS ws FROM starts UNION ALL SELECT ad, s - 3 FROM starts)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 6) AS window_end, ad, count(*)::BIGINT AS clicks FROM pairs GROUP BY ws, ad
