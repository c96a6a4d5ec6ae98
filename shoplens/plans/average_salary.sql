-- Mean of salaries truncated to whole numbers, NaN when there is none.
WITH m AS (
  SELECT line FROM member_json WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
), members AS (
  SELECT line->>'$.name' AS name, TRY_CAST(line->>'$.age' AS BIGINT) AS age,
         TRY_CAST(line->>'$.salary' AS DOUBLE) AS salary, line->>'$.city' AS city,
         line->>'$.postcode' AS postcode, line->>'$.phone' AS phone
  FROM m
)
SELECT coalesce(sum(trunc(salary)::BIGINT) / count(salary), 'NaN'::DOUBLE) AS avg_salary FROM members
