-- collect_snapshot
SELECT v.* FROM (SELECT json_extract_string(i, '$.id') AS video_id, json_extract_string(i, '$.snippet.title') AS title, CAST(timezone('UTC', CAST(json_extract_string(i, '$.snippet.publishedAt') AS TIMESTAMPTZ)) AS DATE) AS published_date, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.viewCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.viewCount')) AS BIGINT) END AS views, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.likeCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.likeCount')) AS BIGINT) END AS likes, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.favoriteCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.favoriteCount')) AS BIGINT) END AS favorite, CASE WHEN regexp_full_match((json_extract_string(i, '$.statistics.commentCount')), '[0-9]+') THEN TRY_CAST((json_extract_string(i, '$.statistics.commentCount')) AS BIGINT) END AS comments, playlist_id, inserted_date FROM (SELECT r.inserted_date, r.playlist_id, unnest(CAST(json_extract(r.body, '$.items') AS JSON[])) AS i FROM (SELECT DISTINCT * FROM video_responses) r)) v JOIN (WITH p AS (SELECT inserted_date, playlist_id, page_no, body, json_extract_string(body, '$.nextPageToken') IS NOT NULL AS has_next, coalesce(json_array_length(json_extract(body, '$.items')), 0) AS n FROM (SELECT DISTINCT * FROM playlist_pages)), g AS (SELECT inserted_date, playlist_id, CAST(count(DISTINCT page_no) AS INTEGER) AS pages, CAST(sum(n) AS BIGINT) AS listed_ids, min(page_no) AS mn, max(page_no) AS mx, count(*) AS nrows, count(*) FILTER (WHERE NOT has_next) AS finals, bool_or(NOT has_next AND page_no = (SELECT max(page_no) FROM p q WHERE q.inserted_date = p.inserted_date AND q.playlist_id = p.playlist_id)) AS last_final FROM p GROUP BY inserted_date, playlist_id), g2 AS (SELECT *, (mn = 0 AND mx = pages - 1 AND nrows = pages AND finals = 1 AND last_final) AS pages_complete, CAST(ceil(listed_ids / 50.0) AS INTEGER) AS batches_expected FROM g), b AS (SELECT DISTINCT * FROM video_responses), bs AS (SELECT g2.inserted_date, g2.playlist_id, CAST(count(DISTINCT b.batch_no) FILTER (WHERE b.batch_no >= 0 AND b.batch_no < g2.batches_expected) AS INTEGER) AS present, coalesce(max(bc.cnt), 1) AS maxb FROM g2 LEFT JOIN b ON b.inserted_date = g2.inserted_date AND b.playlist_id = g2.playlist_id LEFT JOIN (SELECT inserted_date, playlist_id, batch_no, count(*) AS cnt FROM b GROUP BY ALL) bc ON bc.inserted_date = g2.inserted_date AND bc.playlist_id = g2.playlist_id GROUP BY g2.inserted_date, g2.playlist_id) SELECT g2.inserted_date, g2.playlist_id, g2.pages, g2.listed_ids, g2.pages_complete, g2.batches_expected, bs.present AS batches_present, (g2.pages_complete AND bs.present = g2.batches_expected AND bs.maxb <= 1) AS complete FROM g2 JOIN bs ON g2.inserted_date = bs.inserted_date AND g2.playlist_id = bs.playlist_id) c ON c.inserted_date = v.inserted_date AND c.playlist_id = v.playlist_id WHERE c.complete
