-- channel_churn
WITH l AS (SELECT DISTINCT playlist_id, inserted_date, video_id FROM video_snapshots WHERE playlist_id IS NOT NULL),
d AS (SELECT DISTINCT playlist_id, inserted_date FROM l),
s AS (SELECT playlist_id, inserted_date, lag(inserted_date) OVER (PARTITION BY playlist_id ORDER BY inserted_date) AS prev_date FROM d)
SELECT s.playlist_id, s.inserted_date, s.prev_date,
  (SELECT count(*) FROM l WHERE l.playlist_id = s.playlist_id AND l.inserted_date = s.inserted_date) AS listed_videos,
  (SELECT count(*) FROM l WHERE l.playlist_id = s.playlist_id AND l.inserted_date = s.inserted_date
     AND NOT EXISTS (SELECT 1 FROM l p WHERE p.playlist_id = s.playlist_id AND p.inserted_date = s.prev_date AND p.video_id = l.video_id)) AS videos_added,
  (SELECT count(*) FROM l WHERE l.playlist_id = s.playlist_id AND l.inserted_date = s.prev_date
     AND NOT EXISTS (SELECT 1 FROM l c WHERE c.playlist_id = s.playlist_id AND c.inserted_date = s.inserted_date AND c.video_id = l.video_id)) AS videos_vanished
FROM s WHERE s.prev_date IS NOT NULL
