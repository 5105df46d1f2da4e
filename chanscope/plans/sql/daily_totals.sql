-- daily_totals
WITH c AS (SELECT playlist_id, inserted_date AS d, max(CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END) AS s, max(CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END) AS v, max(CASE WHEN regexp_full_match(videos, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(videos, '^[0-9]+') AS BIGINT) END) AS n FROM channel_snapshots GROUP BY playlist_id, inserted_date),
days AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
each AS (SELECT day, playlist_id, arg_max(s, d) FILTER (WHERE s IS NOT NULL) AS s, arg_max(v, d) FILTER (WHERE v IS NOT NULL) AS v, arg_max(n, d) FILTER (WHERE n IS NOT NULL) AS n, max(d) AS seen FROM days JOIN c ON c.d <= days.day GROUP BY day, playlist_id)
SELECT day, CAST(sum(s) AS BIGINT) AS subscribers, CAST(sum(v) AS BIGINT) AS views, CAST(sum(n) AS BIGINT) AS videos, count(*) AS channels, count(*) FILTER (WHERE seen < day) AS carried FROM each GROUP BY day
