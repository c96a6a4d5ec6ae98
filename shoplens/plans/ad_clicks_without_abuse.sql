-- Clicks per day and ad before and after their user had more than ten clicks on one ad within a day.
WITH fields AS (
    SELECT string_split(line, ' ') AS f FROM ad_click_lines
    WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
), clicks AS (
    SELECT f[1]::BIGINT AS ts, f[4] AS "user", f[5] AS ad, epoch_ms(f[1]::BIGINT)::DATE AS day FROM fields
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY "user", ad, day ORDER BY ts) AS n FROM clicks
), barred AS (
    SELECT "user", min(ts) AS barred_at FROM numbered WHERE n = 11 GROUP BY 1
)
SELECT day, ad, count(*) FILTER (barred_at IS NULL OR ts <= barred_at) AS accepted, count(*) FILTER (ts > barred_at) AS refused
FROM clicks LEFT JOIN barred USING ("user") GROUP BY 1, 2
