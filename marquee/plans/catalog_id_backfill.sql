-- Catalog ids after missing ones are filled from pairs of which neither id has another partner.
with docs as (
  select file_id, file_name, modified_at, body::json as doc
  from landed_files where json_valid(body) and json_type(body::json) in ('ARRAY', 'OBJECT')
), elems as (
  select d.file_id, d.file_name, d.modified_at, 'array' as shape, e.key::int as batch_pos, e.value as element
  from docs d, json_each(d.doc) e where json_type(d.doc) = 'ARRAY'
  union all
  select d.file_id, d.file_name, d.modified_at, 'results', e.key::int, e.value
  from docs d, json_each(d.doc, '$.results') e
  where json_type(d.doc) = 'OBJECT' and json_type(d.doc, '$.results') = 'ARRAY'
  union all
  select d.file_id, d.file_name, d.modified_at, 'object', 0, d.doc
  from docs d where json_type(d.doc) = 'OBJECT' and not json_exists(d.doc, '$.results')
), batches as (
  select file_id, file_name, modified_at, batch_pos, shape,
         case shape when 'array' then coalesce(element->>'source', 'unknown')
                    when 'results' then coalesce(element->>'source', split_part(file_name, '_', 1))
                    else split_part(file_name, '_', 1) end as source,
         case when shape = 'object' then 'default'
              else coalesce(element->>'type', element->>'endpoint', 'default') end as batch_type,
         element->>'country' as country,
         element->>'_source_category' as category,
         element,
         case when json_exists(element, '$.data') then element->'data' else element end as payload
  from elems where json_type(element) = 'OBJECT'
), counted as (
  select *,
         (case when json_type(payload) = 'ARRAY' then json_array_length(payload)
               when json_type(payload) = 'OBJECT' and json_exists(payload, '$.data')
                 then case when json_type(payload, '$.data') = 'ARRAY' then json_array_length(payload, '$.data') else 1 end
               when json_type(payload) = 'OBJECT' and json_exists(payload, '$.changes')
                 then case when json_type(payload, '$.changes') = 'ARRAY' then json_array_length(payload, '$.changes') else 1 end
               else 1 end)::bigint as record_count
  from batches
)
, titles as (
  select b.file_id, b.file_name, b.batch_pos, i.key::int as item_pos, i.value->'data' as rec
  from batches b, json_each(b.payload, '$.data') i
  where lower(b.source) = 'flixpatrol' and b.batch_type = 'titles' and json_type(b.payload, '$.data') = 'ARRAY'
    and json_type(i.value, '$.data') = 'OBJECT'
), recs as (
  select file_id, file_name, batch_pos, item_pos, rec->>'id' as flixpatrol_id,
         case when json_type(rec, '$.imdbId') in ('UBIGINT', 'BIGINT') then ('tt' || case when length((rec->>'imdbId')) < 7 then lpad((rec->>'imdbId'), 7, '0') else (rec->>'imdbId') end)
              when json_type(rec, '$.imdbId') = 'DOUBLE' then ('tt' || case when length((trunc((rec->>'imdbId')::double)::bigint::varchar)) < 7 then lpad((trunc((rec->>'imdbId')::double)::bigint::varchar), 7, '0') else (trunc((rec->>'imdbId')::double)::bigint::varchar) end)
              when json_type(rec, '$.imdbId') = 'VARCHAR' and regexp_matches(rec->>'imdbId', '^[0-9]+$') then ('tt' || case when length((rec->>'imdbId')) < 7 then lpad((rec->>'imdbId'), 7, '0') else (rec->>'imdbId') end)
              else rec->>'imdbId' end as imdb_id,
         try_cast(rec->>'tmdbId' as bigint) as tmdb_id, rec->>'title' as title, try_cast(rec->>'type' as int) as kind,
         rec->>'premiere' as premiere, rec->>'description' as description, try_cast(rec->>'length' as int) as length,
         try_cast(rec->>'budget' as bigint) as budget, try_cast(rec->>'boxOffice' as bigint) as box_office,
         try_cast(rec->>'seasons' as int) as seasons, try_cast(rec->>'points' as double) as points,
         try_cast(rec->>'rank' as int) as rank, rec->>'linkWikipedia' as wikipedia_link
  from titles where rec->>'id' is not null and rec->>'id' <> ''
)
, held as (
  select case when regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g') similar to 'tt.+' then regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g')
            when regexp_full_match(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g'), '[0-9]+')
              then 'tt' || case when length(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g')) < 7 then lpad(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g'), 7, '0') else regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g') end end as i, case when tmdb_id > 0 then tmdb_id end as t, 'catalog' as kind, row_pos from title_master
  union all
  select case when regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g') similar to 'tt.+' then regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g')
            when regexp_full_match(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g'), '[0-9]+')
              then 'tt' || case when length(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g')) < 7 then lpad(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g'), 7, '0') else regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g') end end, case when tmdb_id > 0 then tmdb_id end, 'history', null from availability_history
  union all
  select case when regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g') similar to 'tt.+' then regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g')
            when regexp_full_match(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g'), '[0-9]+')
              then 'tt' || case when length(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g')) < 7 then lpad(regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g'), 7, '0') else regexp_replace(imdb_id::varchar, '^\s+|\s+$', '', 'g') end end, case when tmdb_id > 0 then tmdb_id end, 'ranking', null from recs
), pairs as (
  select distinct i, t from held where i is not null and t is not null
), trusted as (
  select i, t from pairs p
  where not exists (select 1 from pairs q where q.i = p.i and q.t <> p.t) and not exists (select 1 from pairs q where q.t = p.t and q.i <> p.i)
)
select m.row_pos, coalesce(by_t.i, m.imdb_id) as imdb_id, coalesce(by_i.t, m.tmdb_id) as tmdb_id,
       case when by_t.i is not null then 'imdb' when by_i.t is not null then 'tmdb' end as filled
from title_master m join held h on h.kind = 'catalog' and h.row_pos = m.row_pos
left join trusted by_t on h.i is null and by_t.t = h.t
left join trusted by_i on h.t is null and by_i.i = h.i
