-- Per-interval word counts ranked by count, then word.
WITH toks AS (
  SELECT received_at, file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE line IS NOT NULL
), words AS (
  SELECT received_at, file_name, line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word FROM toks
)
, c AS (SELECT to_timestamp(floor(epoch_us(received_at) / 5000000) * 5) AS batch_start, word, count(*)::BIGINT AS n FROM words GROUP BY 1, 2)
SELECT batch_start, (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM c
