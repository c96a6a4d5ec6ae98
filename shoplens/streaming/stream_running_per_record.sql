-- Running count of each word in arrival order.
WITH toks AS (
  SELECT received_at, file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE line IS NOT NULL
), words AS (
  SELECT received_at, file_name, line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word FROM toks
)
SELECT file_name, line_no, position, word, (row_number() OVER (PARTITION BY word ORDER BY received_at, file_name, line_no, position))::BIGINT AS running_n FROM words
