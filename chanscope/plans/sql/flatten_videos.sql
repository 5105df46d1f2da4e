-- flatten_videos
SELECT json_extract_string(i, '$.id') AS video_id, json_extract_string(i, '$.snippet.title') AS title, CAST(timezone('UTC', CAST(json_extract_string(i, '$.snippet.publishedAt') AS TIMESTAMPTZ)) AS DATE) AS published_date, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.viewCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.viewCount')) AS BIGINT) END AS views, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.likeCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.likeCount')) AS BIGINT) END AS likes, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.favoriteCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.favoriteCount')) AS BIGINT) END AS favorite, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.commentCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.commentCount')) AS BIGINT) END AS comments, playlist_id, inserted_date FROM (SELECT r.inserted_date, r.playlist_id, unnest(CAST(json_extract(r.body, '$.items') AS JSON[])) AS i FROM (SELECT DISTINCT * FROM video_responses) r)
