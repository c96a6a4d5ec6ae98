-- Word counts in 6-second windows starting every 3 seconds.
WITH toks AS (
  SELECT received_at, file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE line IS NOT NULL
), words AS (
  SELECT received_at, file_name, line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word FROM toks
)
, starts AS (SELECT word, floor(epoch_us(received_at) / 3000000) * 3 AS s FROM words)
, pairs AS (SELECT word, s AS ws FROM starts UNION ALL SELECT word, s - 3 FROM starts)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 6) AS window_end, word, count(*)::BIGINT AS n FROM pairs GROUP BY ws, word
