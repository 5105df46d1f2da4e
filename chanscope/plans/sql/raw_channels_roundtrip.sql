-- raw_channels_roundtrip
SELECT channel_name, CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END AS subscriber, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS views, CASE WHEN regexp_full_match(videos, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(videos, '^[0-9]+') AS BIGINT) END AS videos, playlist_id, inserted_date FROM channel_snapshots
