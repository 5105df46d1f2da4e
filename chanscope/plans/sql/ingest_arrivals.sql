-- ingest_arrivals
WITH r AS (SELECT event_id, CAST(record_no AS INTEGER) AS record_no, object_key, CASE WHEN split_part(object_key, '/', 1) IN ('channel_data', 'video_details') THEN split_part(object_key, '/', 1) ELSE 'unrouted' END AS dataset, TRY_CAST(regexp_extract(object_key, '(^|/)inserted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS inserted_date, CASE WHEN regexp_matches(object_key, '(^|/)playlist_id=([^/]*)(/|$)') THEN regexp_extract(object_key, '(^|/)playlist_id=([^/]*)(/|$)', 2) END AS playlist_id, CAST(et AS TIMESTAMPTZ) AS event_time, received_at FROM (SELECT e.event_id, e.received_at, g.k - 1 AS record_no, url_decode(replace(json_extract_string(CAST(json_extract(e.body, '$.Records') AS JSON[])[g.k], '$.s3.object.key'), '+', ' ')) AS object_key, json_extract_string(CAST(json_extract(e.body, '$.Records') AS JSON[])[g.k], '$.eventTime') AS et FROM (SELECT event_id, min(received_at) AS received_at, arg_min(body, received_at) AS body FROM arrivals GROUP BY event_id) e, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(json_extract(e.body, '$.Records')), 0) AS BIGINT) + 1)) AS k) g)), a AS (SELECT DISTINCT playlist_id, inserted_date FROM r WHERE dataset = 'video_details' AND playlist_id IS NOT NULL AND inserted_date IS NOT NULL) SELECT video_id, title, published_date, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS views, CASE WHEN regexp_full_match(likes, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likes, '^[0-9]+') AS BIGINT) END AS likes, CASE WHEN regexp_full_match(favorite, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(favorite, '^[0-9]+') AS BIGINT) END AS favorite, CASE WHEN regexp_full_match(comments, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(comments, '^[0-9]+') AS BIGINT) END AS comments, playlist_id, inserted_date FROM (SELECT DISTINCT * FROM video_snapshots) v WHERE EXISTS (SELECT 1 FROM a WHERE a.playlist_id = v.playlist_id AND a.inserted_date = v.inserted_date)
