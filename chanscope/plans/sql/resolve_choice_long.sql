-- resolve_choice_long
SELECT views.long AS views, likes, favorite.long AS favorite, comments, video_id, inserted_date FROM crawled_counters
