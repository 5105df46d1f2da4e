-- attach_latest_channel
SELECT v.video_id, v.playlist_id, CASE WHEN regexp_full_match(v.views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(v.views, '^[0-9]+') AS BIGINT) END AS views, c.channel_name FROM (SELECT DISTINCT * FROM video_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots)) v LEFT JOIN (SELECT DISTINCT playlist_id, channel_name FROM (SELECT DISTINCT * FROM channel_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM channel_snapshots))) c ON v.playlist_id = c.playlist_id
