-- max_snapshot
SELECT 'channel_snapshots' AS table_name, max(inserted_date) AS max_date FROM channel_snapshots UNION ALL SELECT 'video_snapshots', max(inserted_date) FROM video_snapshots
