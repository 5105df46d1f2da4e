-- snapshot_coverage
WITH days AS (SELECT inserted_date FROM channel_snapshots UNION SELECT inserted_date FROM video_snapshots), c AS (SELECT DISTINCT inserted_date, playlist_id FROM channel_snapshots), v AS (SELECT DISTINCT inserted_date, playlist_id FROM video_snapshots WHERE playlist_id IS NOT NULL) SELECT d.inserted_date, (SELECT count(*) FROM c WHERE c.inserted_date = d.inserted_date) AS channels, (SELECT count(*) FROM v WHERE v.inserted_date = d.inserted_date) AS playlists, (SELECT count(*) FROM c WHERE c.inserted_date = d.inserted_date AND NOT EXISTS (SELECT 1 FROM v WHERE v.inserted_date = c.inserted_date AND v.playlist_id = c.playlist_id)) AS channels_without_videos, (SELECT count(*) FROM v WHERE v.inserted_date = d.inserted_date AND NOT EXISTS (SELECT 1 FROM c WHERE c.inserted_date = v.inserted_date AND c.playlist_id = v.playlist_id)) AS playlists_without_channel, (SELECT count(*) FROM (SELECT DISTINCT * FROM video_snapshots) x WHERE x.inserted_date = d.inserted_date) AS video_rows, (SELECT count(*) FROM video_snapshots x WHERE x.inserted_date = d.inserted_date AND x.playlist_id IS NULL) AS null_playlist_rows FROM days d
