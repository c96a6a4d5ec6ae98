-- The roster with the newest names of the cell store since 30 March 2024.
WITH names AS (
    SELECT CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS id, name FROM (
        SELECT ('0x' || hex(row_key))::BIGINT AS v, decode(arg_max(cell_value, version)) AS name FROM cell_store
        WHERE family = 'info' AND qualifier = 'name' AND version >= epoch_ms(TIMESTAMP '2024-03-30 00:00:00') GROUP BY row_key
    )
)
SELECT coalesce(n.id, r.id)::BIGINT AS id, CASE WHEN n.id IS NULL THEN r.name ELSE n.name END AS name,
       CASE WHEN r.id IS NULL THEN 'inserted' WHEN n.id IS NOT NULL AND n.name IS DISTINCT FROM r.name THEN 'updated' ELSE 'unchanged' END AS change
FROM roster r FULL JOIN names n ON r.id = n.id
