-- flatten_channels
SELECT json_extract_string(i, '$.snippet.title') AS channel_name, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.subscriberCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.subscriberCount')) AS BIGINT) END AS subscriber, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.viewCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.viewCount')) AS BIGINT) END AS views, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.videoCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.videoCount')) AS BIGINT) END AS videos, json_extract_string(i, '$.contentDetails.relatedPlaylists.uploads') AS playlist_id, inserted_date FROM (SELECT r.inserted_date, unnest(CAST(json_extract(r.body, '$.items') AS JSON[])) AS i FROM (SELECT DISTINCT * FROM channel_responses) r)
