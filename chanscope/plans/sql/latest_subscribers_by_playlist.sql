-- latest_subscribers_by_playlist
SELECT playlist_id, channel_name, CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END AS subscriber, inserted_date FROM (SELECT DISTINCT * FROM channel_snapshots) c WHERE inserted_date = (SELECT max(inserted_date) FROM channel_snapshots x WHERE x.playlist_id = c.playlist_id)
