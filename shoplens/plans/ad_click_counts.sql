-- Clicks per (province, ad) over valid lines.
WITH clicks AS (
WITH valid AS (
  SELECT string_split(line, ' ') AS f
  FROM ad_click_lines
  WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
)
SELECT f[1]::BIGINT AS ts, f[2] AS province, f[3] AS city, f[4] AS "user", f[5] AS ad FROM valid
)
SELECT province, ad, count(*)::BIGINT AS clicks FROM clicks GROUP BY province, ad
