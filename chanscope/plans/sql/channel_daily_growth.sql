-- channel_daily_growth
WITH d AS (SELECT playlist_id, inserted_date, max(CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END) AS s, max(CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END) AS v, max(CASE WHEN regexp_full_match(videos, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(videos, '^[0-9]+') AS BIGINT) END) AS n FROM channel_snapshots GROUP BY playlist_id, inserted_date), l AS (SELECT *, lag(inserted_date) OVER w AS prev_date, lag(s) OVER w AS ps, lag(v) OVER w AS pv, lag(n) OVER w AS pn FROM d WINDOW w AS (PARTITION BY playlist_id ORDER BY inserted_date)) SELECT playlist_id, inserted_date, prev_date, s - ps AS subscriber_change, v - pv AS views_change, n - pn AS videos_change FROM l WHERE prev_date IS NOT NULL
