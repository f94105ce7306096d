-- Catalog ids held by two or more rows, with the greatest row_pos as the winner.
with k as (
  select 'fc_uid' as key_kind, fc_uid as key_value, row_pos from title_master where fc_uid is not null
  union all
  select 'imdb', regexp_replace(imdb_id, '^\s+|\s+$', '', 'g'), row_pos from title_master
  where imdb_id is not null and regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') not in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')
  union all
  select 'tmdb', tmdb_id::varchar, row_pos from title_master where tmdb_id is not null and tmdb_id <> 0
)
select key_kind, key_value, count(*)::bigint as rows, max(row_pos) as winner_row
from k group by key_kind, key_value having count(*) >= 2
