-- attach_playlist
SELECT m.video_id, m.inserted_date, CASE WHEN regexp_full_match(m.views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(m.views, '^[0-9]+') AS BIGINT) END AS views, d.playlist_id FROM (SELECT DISTINCT * FROM video_snapshots) m LEFT JOIN (SELECT DISTINCT video_id, inserted_date, playlist_id FROM (SELECT DISTINCT * FROM video_snapshots)) d ON m.video_id = d.video_id AND m.inserted_date = d.inserted_date
