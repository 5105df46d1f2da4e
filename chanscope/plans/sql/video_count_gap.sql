-- video_count_gap
WITH r AS (SELECT playlist_id, inserted_date, max(CASE WHEN regexp_full_match(videos, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(videos, '^[0-9]+') AS BIGINT) END) AS reported_videos FROM channel_snapshots GROUP BY playlist_id, inserted_date), l AS (SELECT playlist_id, inserted_date, count(DISTINCT video_id) AS n FROM video_snapshots GROUP BY playlist_id, inserted_date) SELECT r.playlist_id, r.inserted_date, r.reported_videos, coalesce(l.n, 0) AS listed_videos, r.reported_videos - coalesce(l.n, 0) AS gap FROM r LEFT JOIN l ON r.playlist_id = l.playlist_id AND r.inserted_date = l.inserted_date
