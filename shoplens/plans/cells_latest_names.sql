-- Newest info:name value per row key of the cell store; the key read as a signed 4-byte integer.
WITH latest AS (
  SELECT row_key, arg_max(cell_value, version) FILTER (WHERE family = 'info' AND qualifier = 'name') AS v
  FROM cell_store GROUP BY row_key
), keyed AS (
  SELECT row_key, ('0x' || hex(row_key))::BIGINT AS u, v FROM latest
)
SELECT row_key, (CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END)::INTEGER AS key_int, decode(v) AS name FROM keyed
