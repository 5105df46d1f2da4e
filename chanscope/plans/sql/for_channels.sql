-- for_channels
SELECT video_id, title, published_date, views, likes, favorite, comments, playlist_id, inserted_date FROM video_snapshots WHERE playlist_id IN ('UUl2q5DIOQdl87TWuJ6aczq8')
