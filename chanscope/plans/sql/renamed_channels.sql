-- renamed_channels
WITH g AS (SELECT playlist_id, channel_name, min(inserted_date) AS first_date, max(inserted_date) AS last_date, CAST(count(DISTINCT inserted_date) AS INTEGER) AS days FROM channel_snapshots GROUP BY playlist_id, channel_name) SELECT * FROM g WHERE playlist_id IN (SELECT playlist_id FROM g GROUP BY playlist_id HAVING count(*) >= 2)
