-- vanished_videos
WITH l AS (SELECT DISTINCT playlist_id, inserted_date, video_id FROM video_snapshots WHERE playlist_id IS NOT NULL), d AS (SELECT DISTINCT playlist_id, inserted_date FROM l), n AS (SELECT playlist_id, inserted_date, lag(inserted_date) OVER (PARTITION BY playlist_id ORDER BY inserted_date) AS prev_date FROM d) SELECT n.playlist_id, n.inserted_date, p.video_id, n.prev_date FROM n JOIN l p ON p.playlist_id = n.playlist_id AND p.inserted_date = n.prev_date WHERE NOT EXISTS (SELECT 1 FROM l c WHERE c.playlist_id = n.playlist_id AND c.inserted_date = n.inserted_date AND c.video_id = p.video_id)
