-- publish_cadence
WITH v AS (SELECT DISTINCT * FROM video_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots)),
w AS (SELECT playlist_id, video_id, min(published_date) AS published_date FROM v
      WHERE playlist_id IS NOT NULL
        AND published_date > CAST((SELECT max(inserted_date) FROM video_snapshots) - INTERVAL 12 MONTH AS DATE)
        AND published_date <= (SELECT max(inserted_date) FROM video_snapshots)
      GROUP BY playlist_id, video_id),
d AS (SELECT playlist_id, published_date, count(*) AS n FROM w GROUP BY playlist_id, published_date),
g AS (SELECT *, published_date - lag(published_date) OVER (PARTITION BY playlist_id ORDER BY published_date) AS gap FROM d)
SELECT playlist_id, count(*) AS publishing_days, CAST(sum(n) AS BIGINT) AS videos, median(gap) AS median_gap_days
FROM g GROUP BY playlist_id
