-- Catalog rows with the rules that their ids and popularity fail.
with cells as (
  select row_pos, fc_uid, tmdb_id, tmdb_popularity, regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') as i from title_master
), checked as (
  select row_pos, fc_uid,
         coalesce(i not in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')
                  and not regexp_full_match(i, 'tt[0-9]{7,}|[0-9]+'), false) as bad_imdb,
         coalesce(tmdb_id < 1, false) as bad_tmdb,
         coalesce(tmdb_popularity < 0 and not isnan(tmdb_popularity), false) as bad_popularity
  from cells
)
select row_pos, fc_uid,
       list_filter([case when bad_imdb then 'imdb_id' end, case when bad_tmdb then 'tmdb_id' end, case when bad_popularity then 'popularity' end],
                   lambda x: x is not null) as failed,
       not (bad_imdb or bad_tmdb or bad_popularity) as valid
from checked
