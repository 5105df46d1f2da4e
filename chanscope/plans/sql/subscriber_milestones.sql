-- subscriber_milestones
WITH c AS (SELECT playlist_id, inserted_date, CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END AS s FROM channel_snapshots),
m AS (SELECT CAST(10 AS BIGINT) ** k AS milestone FROM range(1, 19) r(k))
SELECT c.playlist_id, CAST(m.milestone AS BIGINT) AS milestone, min(c.inserted_date) AS first_date
FROM c JOIN m ON c.s >= m.milestone
WHERE c.playlist_id IS NOT NULL
GROUP BY c.playlist_id, m.milestone
