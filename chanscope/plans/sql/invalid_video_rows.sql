-- invalid_video_rows
WITH r AS (SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date, list_filter([CASE WHEN (views IS NOT NULL AND views <> '' AND NOT regexp_full_match(views, '[0-9]+(\.0+)?')) OR (likes IS NOT NULL AND likes <> '' AND NOT regexp_full_match(likes, '[0-9]+(\.0+)?')) OR (favorite IS NOT NULL AND favorite <> '' AND NOT regexp_full_match(favorite, '[0-9]+(\.0+)?')) OR (comments IS NOT NULL AND comments <> '' AND NOT regexp_full_match(comments, '[0-9]+(\.0+)?')) THEN 'bad_counter' END, CASE WHEN playlist_id IS NULL THEN 'no_playlist' END, CASE WHEN published_date > inserted_date THEN 'published_after_snapshot' END], lambda x: x IS NOT NULL) AS reasons FROM video_snapshots) SELECT * FROM r WHERE len(reasons) > 0
