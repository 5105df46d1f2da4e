-- newer_than
SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date FROM video_snapshots WHERE inserted_date > DATE '2026-03-10'
