-- expand_channels
SELECT DISTINCT c.inserted_date, c.channel_name, c.playlist_id, p.video_id FROM (SELECT json_extract_string(i, '$.snippet.title') AS channel_name, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.subscriberCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.subscriberCount')) AS BIGINT) END AS subscriber, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.viewCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.viewCount')) AS BIGINT) END AS views, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.videoCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.videoCount')) AS BIGINT) END AS videos, json_extract_string(i, '$.contentDetails.relatedPlaylists.uploads') AS playlist_id, inserted_date FROM (SELECT r.inserted_date, unnest(CAST(json_extract(r.body, '$.items') AS JSON[])) AS i FROM (SELECT DISTINCT * FROM channel_responses) r)) c JOIN (SELECT p.inserted_date, p.playlist_id, p.page_no, g.k - 1 AS item_no, json_extract_string(CAST(json_extract(p.body, '$.items') AS JSON[])[g.k], '$.contentDetails.videoId') AS video_id FROM (SELECT DISTINCT * FROM playlist_pages) p, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(json_extract(p.body, '$.items')), 0) AS BIGINT) + 1)) AS k) g) p ON p.inserted_date = c.inserted_date AND p.playlist_id = c.playlist_id WHERE EXISTS (SELECT 1 FROM (SELECT json_extract_string(i, '$.id') AS video_id, json_extract_string(i, '$.snippet.title') AS title, CAST(timezone('UTC', CAST(json_extract_string(i, '$.snippet.publishedAt') AS TIMESTAMPTZ)) AS DATE) AS published_date, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.viewCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.viewCount')) AS BIGINT) END AS views, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.likeCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.likeCount')) AS BIGINT) END AS likes, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.favoriteCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.favoriteCount')) AS BIGINT) END AS favorite, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.commentCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.commentCount')) AS BIGINT) END AS comments, playlist_id, inserted_date FROM (SELECT r.inserted_date, r.playlist_id, unnest(CAST(json_extract(r.body, '$.items') AS JSON[])) AS i FROM (SELECT DISTINCT * FROM video_responses) r)) v WHERE v.inserted_date = c.inserted_date AND v.playlist_id = c.playlist_id AND v.video_id = p.video_id)
