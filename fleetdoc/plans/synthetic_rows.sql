-- 10,000 rows of seeded values for every instance.
WITH ids AS (
  SELECT instance_id, max(captured_at) AS latest, unnest(range(1, 10001)) AS id FROM server_databases GROUP BY instance_id
), m AS (
  SELECT *, md5('42:guid:' || instance_id || ':' || id) AS g,
         [CAST('0x' || md5('42:' || t || ':' || instance_id || ':' || id)[1:8] AS BIGINT) FOR t IN ['int', 'c1', 'c2', 'c3', 'day']] AS h
  FROM ids
)
SELECT instance_id, id, g[1:8] || '-' || g[9:12] || '-' || g[13:16] || '-' || g[17:20] || '-' || g[21:32] AS random_guid,
       CAST(h[1] % 10000 AS INTEGER) AS random_int,
       chr(CAST(65 + h[2] % 26 AS INTEGER)) || chr(CAST(65 + h[3] % 26 AS INTEGER)) || chr(CAST(65 + h[4] % 26 AS INTEGER)) AS random_string,
       latest - to_days(CAST(h[5] % 1000 AS INTEGER)) AS random_date
FROM m
