-- video_dimension_history
WITH days AS (SELECT inserted_date AS d, row_number() OVER (ORDER BY inserted_date) AS n FROM (SELECT DISTINCT inserted_date FROM video_snapshots)),
v AS (SELECT DISTINCT video_id, title, published_date, playlist_id, inserted_date AS d FROM video_snapshots),
r AS (SELECT v.*, n - row_number() OVER (PARTITION BY video_id, title, published_date, playlist_id ORDER BY n) AS run FROM v JOIN days ON v.d = days.d)
SELECT video_id, title, published_date, playlist_id, min(d) AS valid_from, max(d) AS valid_to, max(d) = (SELECT max(d) FROM days) AS is_current FROM r GROUP BY video_id, title, published_date, playlist_id, run
