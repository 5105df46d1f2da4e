-- latest_snapshot
SELECT video_id, title, published_date, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS views, CASE WHEN regexp_full_match(likes, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likes, '^[0-9]+') AS BIGINT) END AS likes, CASE WHEN regexp_full_match(favorite, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(favorite, '^[0-9]+') AS BIGINT) END AS favorite, CASE WHEN regexp_full_match(comments, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(comments, '^[0-9]+') AS BIGINT) END AS comments, playlist_id, inserted_date FROM (SELECT DISTINCT * FROM video_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots))
