-- launch_curve
WITH p AS (SELECT playlist_id, video_id, CAST(inserted_date - published_date AS INTEGER) AS age_days, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS v FROM video_snapshots),
a AS (SELECT playlist_id, age_days, video_id, max(v) AS v FROM p WHERE age_days BETWEEN 0 AND 7 AND playlist_id IS NOT NULL AND v IS NOT NULL GROUP BY playlist_id, age_days, video_id)
SELECT playlist_id, age_days, count(*) AS videos, avg(v) AS mean_views, CAST(median(v) AS DOUBLE) AS median_views FROM a GROUP BY playlist_id, age_days
