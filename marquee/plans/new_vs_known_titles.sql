-- Feed titles (first per id in feed order) split into new and already catalogued.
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
, items as (
  select b.file_id, b.file_name, b.batch_pos, i.key::int as item_pos, b.batch_type, i.value as item
  from batches b, json_each(b.payload, '$.results') i
  where lower(b.source) = 'tmdb' and not contains(b.batch_type, 'genres') and json_type(b.payload, '$.results') = 'ARRAY'
    and json_type(i.value) = 'OBJECT'
), tmdb as (
  select file_id, file_name, batch_pos, item_pos, try_cast(item->>'id' as bigint) as tmdb_id,
         case when contains(batch_type, 'tv') or contains(batch_type, 'airing') then 'tv' else 'movie' end as media_type,
         item->>'media_type' as item_media_type, batch_type,
         coalesce(nullif(item->>'title', ''), nullif(item->>'name', '')) as title,
         coalesce(nullif(item->>'release_date', ''), nullif(item->>'first_air_date', '')) as premiere,
         item->>'original_language' as original_language, item->>'overview' as overview,
         try_cast(item->>'popularity' as double) as popularity, try_cast(item->>'vote_average' as double) as vote_average,
         try_cast(item->>'vote_count' as bigint) as vote_count
  from items
), firsts as (
  select t.*, row_number() over (partition by tmdb_id order by file_name desc, batch_pos, item_pos) as n
  from tmdb t where tmdb_id is not null and tmdb_id <> 0
)
select f.tmdb_id, f.title, coalesce(f.item_media_type, 'unknown') as media_type,
       case when f.overview is not null and f.overview <> '' then left(f.overview, 100) || '...' end as overview,
       exists (select 1 from title_master c where c.tmdb_id = f.tmdb_id) as known
from firsts f where n = 1
