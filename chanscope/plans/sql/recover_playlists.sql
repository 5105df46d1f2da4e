-- recover_playlists
WITH o AS (SELECT video_id, min(playlist_id) AS owner FROM video_snapshots GROUP BY video_id HAVING count(DISTINCT playlist_id) = 1)
SELECT v.video_id, title, published_date, views, likes, favorite, comments, coalesce(playlist_id, owner) AS playlist_id, inserted_date, CASE WHEN playlist_id IS NOT NULL THEN 'folder' WHEN owner IS NOT NULL THEN 'recovered' ELSE 'unknown' END AS playlist_source FROM video_snapshots v LEFT JOIN o ON o.video_id = v.video_id
