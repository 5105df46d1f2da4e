-- resolve_choice_lossless
SELECT CASE WHEN views IS NULL THEN NULL WHEN views.long IS NOT NULL THEN views.long WHEN views.double IS NOT NULL AND isfinite(views.double) AND views.double = floor(views.double) AND views.double >= -9223372036854775808.0 AND views.double < 9223372036854775808.0 THEN CAST(views.double AS BIGINT) ELSE CASE WHEN regexp_full_match(views.string, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(views.string, '^[0-9]+') AS BIGINT) END END AS views, likes, CASE WHEN favorite IS NULL THEN NULL WHEN favorite.long IS NOT NULL THEN favorite.long WHEN favorite.double IS NOT NULL AND isfinite(favorite.double) AND favorite.double = floor(favorite.double) AND favorite.double >= -9223372036854775808.0 AND favorite.double < 9223372036854775808.0 THEN CAST(favorite.double AS BIGINT) ELSE CASE WHEN regexp_full_match(favorite.string, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(favorite.string, '^[0-9]+') AS BIGINT) END END AS favorite, comments, video_id, inserted_date FROM crawled_counters
