-- Addresses and phones of one name sent at most ten minutes apart.
WITH texts AS (
    SELECT partition_id, log_offset, log_time, string_split(try(decode(msg_value)), chr(9)) AS f FROM message_log WHERE topic = 'contacts'
), contacts AS (
    SELECT partition_id, log_offset, log_time, f[1] AS name, f[2] AS payload, f[3] AS tag
    FROM texts WHERE len(f) = 3 AND f[1] <> '' AND f[3] IN ('0', '1')
)
SELECT a.name, a.partition_id AS address_partition, a.log_offset AS address_offset,
       p.partition_id AS phone_partition, p.log_offset AS phone_offset,
       split_part(a.payload, '#', 1) AS city,
       CASE WHEN contains(a.payload, '#') THEN substr(a.payload, strpos(a.payload, '#') + 1) END AS postcode,
       p.payload AS phone
FROM contacts a JOIN contacts p ON a.name = p.name AND a.tag = '0' AND p.tag = '1'
WHERE abs(epoch_us(a.log_time) - epoch_us(p.log_time)) <= 600000000
