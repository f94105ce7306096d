-- Platform catalog items of paged and random-title batches that carry an IMDb id.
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
  select b.file_id, b.batch_pos, i.key::int as item_pos, i.value as item
  from batches b, json_each(b.payload, '$.items') i
  where lower(b.source) = 'disney_plus' and b.batch_type = 'titles' and json_type(b.payload, '$.items') = 'ARRAY'
  union all
  select file_id, batch_pos, 0, payload from batches where lower(source) = 'disney_plus' and batch_type = 'random_title'
)
select file_id, batch_pos, item_pos, item->>'imdb_id' as imdb_id, item->>'title' as title, item->>'type' as item_type,
       try_cast(item->>'release_year' as int) as release_year, item->>'age_certification' as age_certification,
       try_cast(item->>'runtime' as int) as runtime,
       case when json_type(item, '$.genres') = 'ARRAY' then array_to_string(
         list_transform(json_extract(item, '$.genres[*]'), lambda g: g->>'$'), '; ') end as genres,
       try_cast(item->>'imdb_score' as double) as imdb_score, try_cast(item->>'imdb_votes' as bigint) as imdb_votes,
       try_cast(item->>'tmdb_score' as double) as tmdb_score, try_cast(item->>'tmdb_popularity' as double) as tmdb_popularity
from items where json_type(item) = 'OBJECT' and item->>'imdb_id' is not null and item->>'imdb_id' <> ''
