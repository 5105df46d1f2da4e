-- daily_view_gain
WITH d AS (SELECT video_id, inserted_date, max(CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END) AS views FROM video_snapshots GROUP BY video_id, inserted_date), l AS (SELECT *, lag(inserted_date) OVER w AS prev_date, lag(views) OVER w AS prev_views FROM d WINDOW w AS (PARTITION BY video_id ORDER BY inserted_date)) SELECT video_id, inserted_date, prev_date, views, prev_views, views - prev_views AS view_gain FROM l WHERE prev_date IS NOT NULL
