-- video_dimension
SELECT playlist_id, video_id, title, inserted_date, published_date FROM (SELECT DISTINCT * FROM video_snapshots)
