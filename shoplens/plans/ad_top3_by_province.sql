-- Three most-clicked ads per province, ties broken by ad text.
WITH clicks AS (
WITH valid AS (
  SELECT string_split(line, ' ') AS f
  FROM ad_click_lines
  WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
)
SELECT f[1]::BIGINT AS ts, f[2] AS province, f[3] AS city, f[4] AS "user", f[5] AS ad FROM valid
)
, counts AS (SELECT province, ad, count(*)::BIGINT AS clicks FROM clicks GROUP BY province, ad)
, ranked AS (SELECT province, (row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad))::INTEGER AS rank, ad, clicks FROM counts)
SELECT province, rank, ad, clicks FROM ranked WHERE rank <= 3
