-- Cells per catalog column that are empty (an empty token or NaN) but not already null.
select column_name, cleared::bigint as cleared
from (select unnest([
    {'column_name': 'fc_uid', 'cleared': count_if(fc_uid is not null and regexp_replace(fc_uid, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'imdb_id', 'cleared': count_if(imdb_id is not null and regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'tmdb_id', 'cleared': 0},
    {'column_name': 'title', 'cleared': count_if(title is not null and regexp_replace(title, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'title_type', 'cleared': count_if(title_type is not null and regexp_replace(title_type, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'start_year', 'cleared': 0},
    {'column_name': 'season_number', 'cleared': 0},
    {'column_name': 'status', 'cleared': count_if(status is not null and regexp_replace(status, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'premiere_date', 'cleared': count_if(premiere_date is not null and regexp_replace(premiere_date, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'premiere_date_confirmed', 'cleared': 0},
    {'column_name': 'tmdb_popularity', 'cleared': count_if(isnan(tmdb_popularity))},
    {'column_name': 'tmdb_score', 'cleared': count_if(isnan(tmdb_score))},
    {'column_name': 'tmdb_vote_count', 'cleared': 0},
    {'column_name': 'original_language', 'cleared': count_if(original_language is not null and regexp_replace(original_language, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'overview', 'cleared': count_if(overview is not null and regexp_replace(overview, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'tagline', 'cleared': count_if(tagline is not null and regexp_replace(tagline, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'imdb_score', 'cleared': count_if(isnan(imdb_score))},
    {'column_name': 'imdb_vote_count', 'cleared': 0},
    {'column_name': 'age_certification', 'cleared': count_if(age_certification is not null and regexp_replace(age_certification, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'runtime_minutes', 'cleared': 0},
    {'column_name': 'genres', 'cleared': count_if(genres is not null and regexp_replace(genres, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'streaming_platform_us', 'cleared': count_if(streaming_platform_us is not null and regexp_replace(streaming_platform_us, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'flixpatrol_id', 'cleared': count_if(flixpatrol_id is not null and regexp_replace(flixpatrol_id, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))},
    {'column_name': 'flixpatrol_points', 'cleared': count_if(isnan(flixpatrol_points))},
    {'column_name': 'flixpatrol_rank', 'cleared': 0},
    {'column_name': 'budget', 'cleared': 0},
    {'column_name': 'wikipedia_link', 'cleared': count_if(wikipedia_link is not null and regexp_replace(wikipedia_link, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))}
  ], recursive := true) from title_master)
