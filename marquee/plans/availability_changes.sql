-- Availability changes resolved to their shows within each batch.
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
, changes as (
  select b.file_id, b.file_name, b.batch_pos, c.key::int as change_pos, c.value as ch, b.payload, b.country as env_country
  from batches b, json_each(b.payload, '$.changes') c
  where lower(b.source) = 'streaming_availability' and b.batch_type = 'new_shows'
    and json_type(b.payload, '$.changes') = 'ARRAY' and json_type(c.value) = 'OBJECT'
), shows as (
  select b.file_id, b.batch_pos, s.key as show_id, s.value as shw
  from batches b, json_each(b.payload, '$.shows') s
  where lower(b.source) = 'streaming_availability' and b.batch_type = 'new_shows'
    and json_type(b.payload, '$.shows') = 'OBJECT'
), resolved as (
  select c.*, case when json_type(c.ch, '$.show') = 'OBJECT' then c.ch->'show' else s.shw end as shw
  from changes c left join shows s
    on s.file_id = c.file_id and s.batch_pos = c.batch_pos and s.show_id = c.ch->>'showId'
), res as (
  select file_id, file_name, batch_pos, change_pos, shw->>'imdbId' as imdb_id,
         try_cast(regexp_extract(shw->>'tmdbId', '^(?:movie/|tv/)?([0-9]+)$', 1) as bigint) as tmdb_id,
         nullif(regexp_extract(shw->>'tmdbId', '^(movie|tv)/', 1), '') as tmdb_kind,
         shw->>'title' as title,
         coalesce(case when json_type(ch, '$.service') = 'OBJECT' then coalesce(ch->>'$.service.id', ch->>'$.service.name') end,
                  case when json_type(ch, '$.service') = 'VARCHAR' then ch->>'service' end, 'unknown') as service,
         coalesce(ch->>'changeType', 'unknown') as change_type,
         coalesce(lower(ch->>'country'), lower(env_country), 'us') as country,
         try_cast(ch->>'timestamp' as bigint) as ts
  from resolved
  where json_type(shw) = 'OBJECT' and shw->>'imdbId' is not null and shw->>'imdbId' <> ''
)
select file_id, batch_pos, change_pos, imdb_id, tmdb_id, tmdb_kind, title, service, change_type, country from res
