-- trend_matrix
WITH t AS (SELECT c.channel_name, count(*) AS video_counts, CAST(year(v.published_date) * 100 + month(v.published_date) AS INTEGER) AS published_month, strftime(make_date(CAST(CAST(year(v.published_date) * 100 + month(v.published_date) AS INTEGER) // 100 AS INTEGER), CAST(CAST(year(v.published_date) * 100 + month(v.published_date) AS INTEGER) % 100 AS INTEGER), 1), '%b %Y') AS publishedmonthyear FROM (SELECT DISTINCT * FROM video_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots)) v LEFT JOIN (SELECT DISTINCT playlist_id, inserted_date, channel_name FROM channel_snapshots) c ON v.playlist_id = c.playlist_id AND v.inserted_date = c.inserted_date WHERE v.published_date BETWEEN DATE '2025-04-14' AND DATE '2026-03-14' GROUP BY c.channel_name, CAST(year(v.published_date) * 100 + month(v.published_date) AS INTEGER)), m AS (SELECT CAST(202504 + CASE WHEN i < 9 THEN i ELSE i + 88 END AS INTEGER) AS published_month FROM range(12) r(i)), ch AS (SELECT DISTINCT channel_name FROM t) SELECT m.published_month, strftime(make_date(CAST(m.published_month // 100 AS INTEGER), CAST(m.published_month % 100 AS INTEGER), 1), '%b %Y') AS publishedmonthyear, ch.channel_name, CAST(coalesce(t.video_counts, 0) AS BIGINT) AS video_counts FROM m CROSS JOIN ch LEFT JOIN t ON t.channel_name IS NOT DISTINCT FROM ch.channel_name AND t.published_month = m.published_month
