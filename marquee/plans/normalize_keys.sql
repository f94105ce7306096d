-- Strict and lenient IMDb keys and the positive TMDB key of every catalog row.
select row_pos,
       case when regexp_matches(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g'), '^tt.+') then regexp_replace(imdb_id, '^\s+|\s+$', '', 'g')
            when regexp_matches(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$') then 'tt' || case when length(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g')) < 7 then lpad(regexp_replace(imdb_id, '^\s+|\s+$', '', 'g'), 7, '0') else regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') end
            else null end as imdb_strict,
       case when regexp_matches(imdb_id, '^[0-9]+$') then 'tt' || case when length(imdb_id) < 7 then lpad(imdb_id, 7, '0') else imdb_id end
            else imdb_id end as imdb_lenient,
       case when tmdb_id > 0 then tmdb_id else null end as tmdb_key
from title_master
