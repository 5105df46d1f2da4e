-- landing_audit
WITH routed AS (SELECT event_id, CAST(record_no AS INTEGER) AS record_no, object_key, CASE WHEN split_part(object_key, '/', 1) IN ('channel_data', 'video_details') THEN split_part(object_key, '/', 1) ELSE 'unrouted' END AS dataset, TRY_CAST(regexp_extract(object_key, '(^|/)inserted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS inserted_date, CASE WHEN regexp_matches(object_key, '(^|/)playlist_id=([^/]*)(/|$)') THEN regexp_extract(object_key, '(^|/)playlist_id=([^/]*)(/|$)', 2) END AS playlist_id, CAST(et AS TIMESTAMPTZ) AS event_time, received_at FROM (SELECT e.event_id, e.received_at, g.k - 1 AS record_no, url_decode(replace(json_extract_string(CAST(json_extract(e.body, '$.Records') AS JSON[])[g.k], '$.s3.object.key'), '+', ' ')) AS object_key, json_extract_string(CAST(json_extract(e.body, '$.Records') AS JSON[])[g.k], '$.eventTime') AS et FROM (SELECT event_id, min(received_at) AS received_at, arg_min(body, received_at) AS body FROM arrivals GROUP BY event_id) e, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(json_extract(e.body, '$.Records')), 0) AS BIGINT) + 1)) AS k) g)),
f AS (SELECT dataset, CASE WHEN dataset = 'video_details' THEN playlist_id END AS p, inserted_date AS d, count(DISTINCT object_key) AS files FROM routed WHERE dataset <> 'unrouted' AND inserted_date IS NOT NULL GROUP BY ALL),
r AS (SELECT 'video_details' AS dataset, playlist_id AS p, inserted_date AS d, count(*) AS n FROM video_snapshots GROUP BY ALL UNION ALL SELECT 'channel_data', NULL, inserted_date, count(*) FROM channel_snapshots GROUP BY ALL)
SELECT coalesce(f.dataset, r.dataset) AS dataset, coalesce(f.p, r.p) AS playlist_id, coalesce(f.d, r.d) AS inserted_date, coalesce(files, 0) AS files, coalesce(n, 0) AS row_count, CASE WHEN n IS NULL THEN 'no_rows' WHEN files IS NULL THEN 'not_announced' ELSE 'ok' END AS finding FROM f FULL JOIN r ON f.dataset = r.dataset AND f.p IS NOT DISTINCT FROM r.p AND f.d = r.d
