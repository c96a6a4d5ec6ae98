-- One info:name cell per roster row with a name, keyed by the id's 8 big-endian bytes.
SELECT from_hex(lpad(hex(id), 16, '0')) AS row_key, 'info' AS family, 'name' AS qualifier, encode(name) AS cell_value
FROM roster WHERE name IS NOT NULL
