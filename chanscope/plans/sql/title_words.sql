-- title_words
WITH p AS (SELECT playlist_id, video_id, title, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS v FROM video_snapshots WHERE playlist_id IS NOT NULL AND inserted_date = (SELECT max(inserted_date) FROM video_snapshots)),
e AS (SELECT playlist_id, video_id, max(v) AS v FROM p GROUP BY ALL HAVING max(v) IS NOT NULL),
w AS (SELECT DISTINCT playlist_id, video_id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*'))) AS word FROM p),
m AS (SELECT playlist_id, CAST(median(v) AS DOUBLE) AS channel_median FROM e GROUP BY playlist_id)
SELECT playlist_id, word, count(*) AS videos, CAST(median(v) AS DOUBLE) AS median_views, any_value(channel_median) AS channel_median FROM w JOIN e USING (playlist_id, video_id) JOIN m USING (playlist_id) GROUP BY playlist_id, word
