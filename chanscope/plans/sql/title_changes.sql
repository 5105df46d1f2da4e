-- title_changes
WITH t AS (SELECT DISTINCT video_id, inserted_date, title FROM video_snapshots), d AS (SELECT DISTINCT video_id, inserted_date FROM t), n AS (SELECT video_id, inserted_date, lag(inserted_date) OVER (PARTITION BY video_id ORDER BY inserted_date) AS prev_date FROM d), nw AS (SELECT n.video_id, n.inserted_date, n.prev_date, t.title FROM n JOIN t ON t.video_id = n.video_id AND t.inserted_date = n.inserted_date WHERE n.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t p WHERE p.video_id = n.video_id AND p.inserted_date = n.prev_date AND p.title = t.title)), od AS (SELECT n.video_id, n.inserted_date, t.title FROM n JOIN t ON t.video_id = n.video_id AND t.inserted_date = n.prev_date WHERE NOT EXISTS (SELECT 1 FROM t c WHERE c.video_id = n.video_id AND c.inserted_date = n.inserted_date AND c.title = t.title)) SELECT nw.video_id, nw.inserted_date, nw.prev_date, od.title AS old_title, nw.title AS new_title FROM nw JOIN od ON nw.video_id = od.video_id AND nw.inserted_date = od.inserted_date
