-- Occurrences of every space-separated token (Java split rules), most frequent first.
WITH toks AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE line IS NOT NULL
)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word ORDER BY n DESC
