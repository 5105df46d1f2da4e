-- trailing_months
SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date, CAST(year(published_date) * 100 + month(published_date) AS INTEGER) AS published_month FROM video_snapshots WHERE CAST(year(published_date) * 100 + month(published_date) AS INTEGER) BETWEEN 202504 AND 202603
