-- weekly_digest
WITH c AS (SELECT playlist_id, channel_name, inserted_date AS d, CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END AS s, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS v FROM channel_snapshots),
m AS (SELECT max(d) AS newest FROM c),
names AS (SELECT DISTINCT playlist_id AS p,
  (SELECT min(channel_name) FROM c n WHERE n.playlist_id = c.playlist_id AND n.d = (SELECT max(d) FROM c l WHERE l.playlist_id = c.playlist_id)) AS channel_name
  FROM c),
s1 AS (SELECT playlist_id AS p, s FROM c WHERE s IS NOT NULL QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY d DESC, s DESC) = 1),
s0 AS (SELECT playlist_id AS p, s FROM c, m WHERE s IS NOT NULL AND d <= newest - 7 QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY d DESC, s DESC) = 1),
v1 AS (SELECT playlist_id AS p, v FROM c WHERE v IS NOT NULL QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY d DESC, v DESC) = 1),
v0 AS (SELECT playlist_id AS p, v FROM c, m WHERE v IS NOT NULL AND d <= newest - 7 QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY d DESC, v DESC) = 1),
u AS (SELECT playlist_id AS p, count(DISTINCT video_id) AS uploads FROM video_snapshots, m WHERE published_date > newest - 7 AND published_date <= newest GROUP BY playlist_id),
g AS (SELECT names.p, channel_name, s1.s AS subscribers, s1.s - s0.s AS subscriber_gain, v1.v - v0.v AS view_gain, coalesce(uploads, 0) AS uploads FROM names LEFT JOIN s1 USING (p) LEFT JOIN s0 USING (p) LEFT JOIN v1 USING (p) LEFT JOIN v0 USING (p) LEFT JOIN u USING (p))
SELECT p AS playlist_id, channel_name, subscribers, subscriber_gain, view_gain, uploads, CASE WHEN view_gain IS NOT NULL THEN rank() OVER (ORDER BY view_gain DESC NULLS LAST) END AS place FROM g
