-- Each user's clicks cut into visits by half an hour without a click.
WITH c AS (
  SELECT string_split(line, ' ') AS f FROM ad_click_lines
  WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
), t AS (
  SELECT f[4] AS "user", CAST(f[1] AS BIGINT) AS ts, f[5] AS ad FROM c
), n AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS fresh FROM t
), s AS (
  SELECT *, sum(fresh) OVER (PARTITION BY "user" ORDER BY ts) AS k FROM n
)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_clicks, count(DISTINCT ad) AS n_ads
FROM s GROUP BY "user", k
