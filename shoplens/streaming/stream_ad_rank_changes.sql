-- Ranks one to three of each province after every file, where the ad is another one than before.
WITH clicks AS (
    SELECT file_name, string_split(line, ' ') AS f FROM ad_click_files
    WHERE regexp_matches(line, '^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+( |$)')
), counts AS (
    SELECT file_name, f[2] AS province, f[5] AS ad, count(*) AS n FROM clicks GROUP BY 1, 2, 3
), grid AS (
    SELECT * FROM (SELECT DISTINCT file_name FROM ad_click_files), (SELECT DISTINCT province, ad FROM counts)
), totals AS (
    SELECT file_name, province, ad, sum(coalesce(n, 0)) OVER (PARTITION BY province, ad ORDER BY file_name) AS clicks
    FROM grid LEFT JOIN counts USING (file_name, province, ad)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, province ORDER BY clicks DESC, ad) AS rank FROM totals WHERE clicks > 0
), changed AS (
    SELECT *, lag(ad) OVER (PARTITION BY province, rank ORDER BY file_name) AS was FROM ranked WHERE rank <= 3
)
SELECT file_name, province, rank::INTEGER AS rank, ad, clicks::BIGINT AS clicks FROM changed WHERE was IS DISTINCT FROM ad
