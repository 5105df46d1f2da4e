-- counter_form_profile
SELECT 'video_snapshots' AS table_name, 'views' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(views, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(views, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE views = '') AS empty_text, count(*) FILTER (WHERE views IS NULL) AS null_values, count(*) FILTER (WHERE views <> '' AND NOT regexp_full_match(views, '[0-9]+') AND NOT regexp_full_match(views, '[0-9]+\.0+')) AS other_text FROM video_snapshots GROUP BY inserted_date UNION ALL SELECT 'video_snapshots' AS table_name, 'likes' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(likes, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(likes, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE likes = '') AS empty_text, count(*) FILTER (WHERE likes IS NULL) AS null_values, count(*) FILTER (WHERE likes <> '' AND NOT regexp_full_match(likes, '[0-9]+') AND NOT regexp_full_match(likes, '[0-9]+\.0+')) AS other_text FROM video_snapshots GROUP BY inserted_date UNION ALL SELECT 'video_snapshots' AS table_name, 'favorite' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(favorite, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(favorite, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE favorite = '') AS empty_text, count(*) FILTER (WHERE favorite IS NULL) AS null_values, count(*) FILTER (WHERE favorite <> '' AND NOT regexp_full_match(favorite, '[0-9]+') AND NOT regexp_full_match(favorite, '[0-9]+\.0+')) AS other_text FROM video_snapshots GROUP BY inserted_date UNION ALL SELECT 'video_snapshots' AS table_name, 'comments' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(comments, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(comments, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE comments = '') AS empty_text, count(*) FILTER (WHERE comments IS NULL) AS null_values, count(*) FILTER (WHERE comments <> '' AND NOT regexp_full_match(comments, '[0-9]+') AND NOT regexp_full_match(comments, '[0-9]+\.0+')) AS other_text FROM video_snapshots GROUP BY inserted_date UNION ALL SELECT 'channel_snapshots' AS table_name, 'subscriber' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(subscriber, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(subscriber, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE subscriber = '') AS empty_text, count(*) FILTER (WHERE subscriber IS NULL) AS null_values, count(*) FILTER (WHERE subscriber <> '' AND NOT regexp_full_match(subscriber, '[0-9]+') AND NOT regexp_full_match(subscriber, '[0-9]+\.0+')) AS other_text FROM channel_snapshots GROUP BY inserted_date UNION ALL SELECT 'channel_snapshots' AS table_name, 'views' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(views, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(views, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE views = '') AS empty_text, count(*) FILTER (WHERE views IS NULL) AS null_values, count(*) FILTER (WHERE views <> '' AND NOT regexp_full_match(views, '[0-9]+') AND NOT regexp_full_match(views, '[0-9]+\.0+')) AS other_text FROM channel_snapshots GROUP BY inserted_date UNION ALL SELECT 'channel_snapshots' AS table_name, 'videos' AS column_name, inserted_date, count(*) FILTER (WHERE regexp_full_match(videos, '[0-9]+')) AS integer_text, count(*) FILTER (WHERE regexp_full_match(videos, '[0-9]+\.0+')) AS whole_float_text, count(*) FILTER (WHERE videos = '') AS empty_text, count(*) FILTER (WHERE videos IS NULL) AS null_values, count(*) FILTER (WHERE videos <> '' AND NOT regexp_full_match(videos, '[0-9]+') AND NOT regexp_full_match(videos, '[0-9]+\.0+')) AS other_text FROM channel_snapshots GROUP BY inserted_date
