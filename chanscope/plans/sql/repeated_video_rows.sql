-- repeated_video_rows
SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date, count(*) AS copies FROM video_snapshots GROUP BY ALL HAVING count(*) >= 2
