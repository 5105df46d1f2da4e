-- engagement_rate
WITH v AS (
  SELECT playlist_id, video_id, max(CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END) AS views,
         max(CASE WHEN regexp_full_match(likes, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(likes, '^[0-9]+') AS BIGINT) END) AS likes,
         max(CASE WHEN regexp_full_match(comments, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(comments, '^[0-9]+') AS BIGINT) END) AS comments
  FROM video_snapshots
  WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots) AND playlist_id IS NOT NULL
  GROUP BY playlist_id, video_id),
t AS (
  SELECT playlist_id, count(*) AS videos, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(comments) AS BIGINT) AS comments
  FROM v GROUP BY playlist_id)
SELECT playlist_id, videos, views, likes, comments,
       CASE WHEN views > 0 THEN likes * (1000.0 / views) END AS likes_per_1k_views,
       CASE WHEN views > 0 THEN comments * (1000.0 / views) END AS comments_per_1k_views
FROM t
