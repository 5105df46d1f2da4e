-- video_lifecycle
SELECT video_id, min(inserted_date) AS first_seen, max(inserted_date) AS last_seen, CAST(count(DISTINCT inserted_date) AS INTEGER) AS days_seen, max(inserted_date) < (SELECT max(inserted_date) FROM video_snapshots) AS gone FROM video_snapshots GROUP BY video_id
