-- batch_ids
WITH bad AS (SELECT DISTINCT inserted_date, playlist_id FROM (SELECT DISTINCT * FROM playlist_pages) GROUP BY inserted_date, playlist_id, page_no HAVING count(*) > 1), it AS (SELECT * FROM (SELECT p.inserted_date, p.playlist_id, p.page_no, g.k - 1 AS item_no, json_extract_string(CAST(json_extract(p.body, '$.items') AS JSON[])[g.k], '$.contentDetails.videoId') AS video_id FROM (SELECT DISTINCT * FROM playlist_pages) p, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(json_extract(p.body, '$.items')), 0) AS BIGINT) + 1)) AS k) g) x WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.inserted_date = x.inserted_date AND bad.playlist_id = x.playlist_id)), pos AS (SELECT *, row_number() OVER (PARTITION BY inserted_date, playlist_id ORDER BY page_no, item_no) - 1 AS idx FROM it) SELECT inserted_date, playlist_id, CAST(idx // 50 AS INTEGER) AS batch_no, string_agg(video_id, ',' ORDER BY idx) AS ids, CAST(count(*) AS INTEGER) AS n_ids FROM pos GROUP BY inserted_date, playlist_id, idx // 50
