-- attach_channel
SELECT v.video_id, v.playlist_id, v.inserted_date, c.channel_name FROM (SELECT DISTINCT * FROM video_snapshots) v LEFT JOIN (SELECT DISTINCT playlist_id, inserted_date, channel_name FROM channel_snapshots) c ON v.playlist_id = c.playlist_id AND v.inserted_date = c.inserted_date
