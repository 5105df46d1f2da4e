-- subscriber_share
WITH r AS (SELECT channel_name, CASE WHEN regexp_full_match(subscriber, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(subscriber, '^[0-9]+') AS BIGINT) END AS subscriber FROM (SELECT DISTINCT * FROM channel_snapshots) c WHERE inserted_date = (SELECT max(inserted_date) FROM channel_snapshots x WHERE x.channel_name = c.channel_name)), t AS (SELECT sum(subscriber) AS total FROM r) SELECT r.channel_name, r.subscriber, CASE WHEN t.total = 0 OR t.total IS NULL OR r.subscriber IS NULL THEN NULL ELSE CAST(round_even(CAST(r.subscriber AS DECIMAL(38,0)) * 100 / CAST(t.total AS DECIMAL(38,0)), 0) AS INTEGER) END AS share_pct FROM r, t
