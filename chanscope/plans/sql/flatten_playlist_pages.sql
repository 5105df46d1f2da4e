-- flatten_playlist_pages
SELECT inserted_date, playlist_id, page_no, CAST(item_no AS INTEGER) AS item_no, video_id FROM (SELECT p.inserted_date, p.playlist_id, p.page_no, g.k - 1 AS item_no, json_extract_string(CAST(json_extract(p.body, '$.items') AS JSON[])[g.k], '$.contentDetails.videoId') AS video_id FROM (SELECT DISTINCT * FROM playlist_pages) p, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(json_extract(p.body, '$.items')), 0) AS BIGINT) + 1)) AS k) g)
