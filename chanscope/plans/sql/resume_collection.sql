-- resume_collection
WITH u AS (SELECT DISTINCT inserted_date, playlist_id FROM (SELECT inserted_date, json_extract_string(i, '$.contentDetails.relatedPlaylists.uploads') AS playlist_id FROM (SELECT inserted_date, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS i FROM channel_responses)) WHERE playlist_id IS NOT NULL),
p AS (SELECT inserted_date, playlist_id, page_no, min(body) AS body, json_extract_string(min(body), '$.nextPageToken') AS token FROM playlist_pages WHERE page_no >= 0 GROUP BY inserted_date, playlist_id, page_no HAVING count(DISTINCT body) = 1),
stops AS (SELECT u.inserted_date, u.playlist_id, (SELECT min(n) FROM (SELECT 0 AS n UNION ALL SELECT page_no + 1 FROM p q WHERE q.inserted_date = u.inserted_date AND q.playlist_id = u.playlist_id) c WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.inserted_date = u.inserted_date AND q.playlist_id = u.playlist_id AND q.page_no = c.n)) AS gap, (SELECT min(page_no) FROM p q WHERE q.inserted_date = u.inserted_date AND q.playlist_id = u.playlist_id AND q.token IS NULL) AS last_page FROM u),
items AS (SELECT s.inserted_date, s.playlist_id, p.page_no, unnest(CAST(json_extract(p.body, '$.items') AS JSON[])) AS i, generate_subscripts(CAST(json_extract(p.body, '$.items') AS JSON[]), 1) AS k FROM stops s JOIN p ON p.inserted_date = s.inserted_date AND p.playlist_id = s.playlist_id WHERE s.last_page < s.gap AND p.page_no <= s.last_page),
ids AS (SELECT inserted_date, playlist_id, json_extract_string(i, '$.contentDetails.videoId') AS id, row_number() OVER (PARTITION BY inserted_date, playlist_id ORDER BY page_no, k) - 1 AS place FROM items),
wanted AS (SELECT inserted_date, playlist_id, CAST(place // 50 AS INTEGER) AS number, string_agg(id, ',' ORDER BY place) AS argument FROM ids GROUP BY inserted_date, playlist_id, place // 50),
here AS (SELECT inserted_date, playlist_id, batch_no FROM video_responses GROUP BY inserted_date, playlist_id, batch_no HAVING count(DISTINCT body) = 1)
SELECT s.inserted_date, s.playlist_id, 'page' AS request, CAST(s.gap AS INTEGER) AS number, p.token AS argument FROM stops s LEFT JOIN p ON p.inserted_date = s.inserted_date AND p.playlist_id = s.playlist_id AND p.page_no = s.gap - 1 WHERE s.last_page IS NULL OR s.last_page >= s.gap
UNION ALL
SELECT w.inserted_date, w.playlist_id, 'videos', w.number, w.argument FROM wanted w LEFT JOIN here h ON h.inserted_date = w.inserted_date AND h.playlist_id = w.playlist_id AND h.batch_no = w.number WHERE h.batch_no IS NULL
