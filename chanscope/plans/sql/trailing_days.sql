-- trailing_days
SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date FROM video_snapshots WHERE published_date BETWEEN DATE '2025-04-14' AND DATE '2026-03-14'
