-- Every IMDb and TMDB key of the catalog with its owner: the greatest row_pos carrying it.
with k as (
  select 'imdb' as key_kind, regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') as key_value, row_pos from title_master
  where imdb_id is not null and regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') not in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')
  union all
  select 'tmdb', tmdb_id::varchar, row_pos from title_master where tmdb_id is not null and tmdb_id <> 0
)
select key_kind, key_value, max(row_pos) as owner_row, count(*)::bigint as rows
from k group by key_kind, key_value
