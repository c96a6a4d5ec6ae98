-- Users with at least three ratings on items with text.
WITH r AS (
  SELECT seq, string_split(line, '::') AS f FROM rating_lines
), ratings AS (
  SELECT seq, f[1] AS "user", f[2] AS item, TRY_CAST(trim(f[3]) AS DOUBLE) AS rating
  FROM r WHERE len(f) >= 3 AND TRY_CAST(trim(f[3]) AS DOUBLE) IS NOT NULL
), d AS (
  SELECT seq, string_split(line, '::') AS f FROM item_doc_lines
), docs AS (
  SELECT seq, f[1] AS item, f[2] AS text FROM d
), items AS (
  SELECT DISTINCT item FROM docs WHERE split_part(text, '|', 1) <> ''
), active AS (
  SELECT "user", count(*)::BIGINT AS n_ratings FROM ratings
  WHERE item IN (SELECT item FROM items) GROUP BY "user" HAVING count(*) >= 3
), uidx AS (
  SELECT "user", (row_number() OVER (ORDER BY min(seq)) - 1)::INTEGER AS user_idx
  FROM ratings WHERE "user" IN (SELECT "user" FROM active) GROUP BY "user"
), iidx AS (
  SELECT item, (row_number() OVER (ORDER BY min(seq)) - 1)::INTEGER AS item_idx
  FROM ratings WHERE "user" IN (SELECT "user" FROM active) AND item IN (SELECT item FROM items)
  GROUP BY item
), matrix AS (
  SELECT u.user_idx, i.item_idx, sum(r.rating) AS rating
  FROM ratings r JOIN uidx u ON r."user" = u."user" JOIN iidx i ON r.item = i.item
  GROUP BY u.user_idx, i.item_idx
), texts AS (
  SELECT i.item_idx,
         array_to_string(list_slice(regexp_extract_all(replace(coalesce(arg_max(d.text, d.seq), ''), '|', ' '), '[^\s]+'), 1, 4), ' ') AS text
  FROM docs d JOIN iidx i ON d.item = i.item GROUP BY i.item_idx
), n_docs AS (
  SELECT count(*) AS n FROM texts
), occ AS (
  SELECT item_idx, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]{2,}')) AS term FROM texts
), stats AS (
  SELECT term, count(*) AS occurrences, count(DISTINCT item_idx) AS df FROM occ GROUP BY term
), vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_idx FROM (
    SELECT term FROM stats
    WHERE term <> 'english' AND df <= 0.7 * (SELECT n FROM n_docs)
    ORDER BY occurrences DESC, term LIMIT 100)
)
SELECT "user", n_ratings FROM active
