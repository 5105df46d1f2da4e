-- top_k_videos
WITH v AS (SELECT video_id, playlist_id, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS views FROM (SELECT DISTINCT * FROM video_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots))), r AS (SELECT *, dense_rank() OVER (PARTITION BY playlist_id ORDER BY views DESC NULLS LAST) AS rk FROM v) SELECT c.channel_name, r.playlist_id, r.video_id, r.views, CAST(r.rk AS INTEGER) AS rank FROM r LEFT JOIN (SELECT DISTINCT playlist_id, channel_name FROM (SELECT DISTINCT * FROM channel_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM channel_snapshots))) c ON r.playlist_id = c.playlist_id WHERE r.rk <= 10
