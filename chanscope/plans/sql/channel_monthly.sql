-- channel_monthly
SELECT c.channel_name, v.playlist_id, CAST(year(v.published_date) * 100 + month(v.published_date) AS INTEGER) AS published_month, CAST(sum(CASE WHEN regexp_full_match(v.views, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(v.views, '^[0-9]+') AS BIGINT) END) AS BIGINT) AS totalviews, CAST(sum(CASE WHEN regexp_full_match(v.likes, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(v.likes, '^[0-9]+') AS BIGINT) END) AS BIGINT) AS totallikes, CAST(sum(CASE WHEN regexp_full_match(v.favorite, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(v.favorite, '^[0-9]+') AS BIGINT) END) AS BIGINT) AS totalfavorite, CAST(sum(CASE WHEN regexp_full_match(v.comments, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(v.comments, '^[0-9]+') AS BIGINT) END) AS BIGINT) AS totalcomments FROM (SELECT DISTINCT * FROM video_snapshots WHERE inserted_date = (SELECT max(inserted_date) FROM video_snapshots)) v LEFT JOIN (SELECT DISTINCT playlist_id, inserted_date, channel_name FROM channel_snapshots) c ON v.playlist_id = c.playlist_id AND v.inserted_date = c.inserted_date GROUP BY c.channel_name, v.playlist_id, CAST(year(v.published_date) * 100 + month(v.published_date) AS INTEGER)
