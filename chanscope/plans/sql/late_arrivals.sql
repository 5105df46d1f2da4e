-- late_arrivals
WITH r AS (SELECT event_id, CAST(record_no AS INTEGER) AS record_no, object_key, CASE WHEN split_part(object_key, '/', 1) IN ('channel_data', 'video_details') THEN split_part(object_key, '/', 1) ELSE 'unrouted' END AS dataset, TRY_CAST(regexp_extract(object_key, '(^|/)inserted_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS inserted_date, CASE WHEN regexp_matches(object_key, '(^|/)playlist_id=([^/]*)(/|$)') THEN regexp_extract(object_key, '(^|/)playlist_id=([^/]*)(/|$)', 2) END AS playlist_id, CAST(et AS TIMESTAMPTZ) AS event_time, received_at FROM (SELECT e.event_id, e.received_at, g.k - 1 AS record_no, url_decode(replace(json_extract_string(CAST(json_extract(e.body, '$.Records') AS JSON[])[g.k], '$.s3.object.key'), '+', ' ')) AS object_key, json_extract_string(CAST(json_extract(e.body, '$.Records') AS JSON[])[g.k], '$.eventTime') AS et FROM (SELECT event_id, min(received_at) AS received_at, arg_min(body, received_at) AS body FROM arrivals GROUP BY event_id) e, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(json_extract(e.body, '$.Records')), 0) AS BIGINT) + 1)) AS k) g)), c AS (SELECT * FROM r WHERE dataset <> 'unrouted' AND inserted_date IS NOT NULL), n AS (SELECT c.*, (SELECT max(o.inserted_date) FROM c o WHERE o.dataset = c.dataset AND o.received_at < c.received_at) AS newest_before FROM c) SELECT event_id, record_no, dataset, inserted_date, received_at, newest_before FROM n WHERE inserted_date < newest_before
