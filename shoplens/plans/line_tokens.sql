-- One row per token with its 0-based position in the line.
WITH toks AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE line IS NOT NULL
)
SELECT file_name, line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS token FROM toks
