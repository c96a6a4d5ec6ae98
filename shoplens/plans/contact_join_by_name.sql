-- Latest address and latest phone per name, names having both.
WITH recs AS (
  SELECT partition_id, log_offset, log_time, try(decode(msg_value)) AS v FROM message_log WHERE topic = 'contacts'
), f AS (
  SELECT *, string_split(v, chr(9)) AS f FROM recs WHERE v IS NOT NULL
), contacts AS (
  SELECT partition_id, log_offset, f[1] AS name, f[3]::INTEGER AS tag, f[2] AS payload,
         CASE WHEN f[3] = '0' THEN split_part(f[2], '#', 1) END AS city,
         CASE WHEN f[3] = '0' AND contains(f[2], '#') THEN substr(f[2], strpos(f[2], '#') + 1) END AS postcode,
         CASE WHEN f[3] = '1' THEN f[2] END AS phone, log_time
  FROM f WHERE len(f) = 3 AND f[1] <> '' AND f[3] IN ('0', '1')
)
, a AS (SELECT name, arg_max(city, log_offset) AS city, arg_max(postcode, log_offset) AS postcode FROM contacts WHERE tag = 0 GROUP BY name)
, p AS (SELECT name, arg_max(phone, log_offset) AS phone FROM contacts WHERE tag = 1 GROUP BY name)
SELECT a.name, a.city, a.postcode, p.phone FROM a JOIN p ON a.name = p.name
