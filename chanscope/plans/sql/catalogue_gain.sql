-- catalogue_gain
WITH p AS (SELECT video_id, playlist_id, inserted_date AS d, published_date, CASE WHEN regexp_full_match(views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views, '^[0-9]+') AS BIGINT) END AS v FROM video_snapshots),
m AS (SELECT max(d) AS newest FROM p),
daily AS (SELECT video_id, d, max(v) AS v FROM p GROUP BY video_id, d),
base AS (SELECT video_id, v FROM (SELECT video_id, v, row_number() OVER (PARTITION BY video_id ORDER BY d DESC) AS r FROM daily, m WHERE d <= newest - 7) WHERE r = 1),
born AS (SELECT video_id, min(published_date) AS first_day FROM p GROUP BY video_id),
g AS (SELECT n.video_id, f.first_day, n.v - CASE WHEN b.video_id IS NOT NULL THEN b.v WHEN f.first_day > m.newest - 7 THEN 0 END AS gain FROM daily n JOIN m ON n.d = m.newest JOIN born f ON f.video_id = n.video_id LEFT JOIN base b ON b.video_id = n.video_id),
r AS (SELECT DISTINCT p.playlist_id, g.video_id, g.first_day, g.gain FROM p JOIN m ON p.d = m.newest JOIN g ON g.video_id = p.video_id WHERE g.gain IS NOT NULL)
SELECT playlist_id, CAST(year(first_day) * 100 + month(first_day) AS INTEGER) AS published_month, count(*) AS videos, CAST(sum(gain) AS BIGINT) AS view_gain FROM r GROUP BY 1, 2
