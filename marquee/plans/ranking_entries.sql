-- Ranking entries of every FlixPatrol batch, with snake or camel case ids.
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
, entries as (
  select b.file_id, b.batch_pos, i.key::int as item_pos,
         case when json_type(i.value, '$.data') = 'OBJECT' then i.value->'data' else i.value end as e
  from batches b, json_each(b.payload, '$.data') i
  where lower(b.source) = 'flixpatrol' and json_type(b.payload, '$.data') = 'ARRAY'
)
select file_id, batch_pos, item_pos, e->>'id' as flixpatrol_id, e->>'title' as title,
       try_cast(coalesce(e->>'tmdb_id', e->>'tmdbId') as bigint) as tmdb_id,
       case when json_type(e, '$.imdb_id') = 'VARCHAR' then e->>'imdb_id'
            when json_type(e, '$.imdbId') in ('UBIGINT', 'BIGINT') then ('tt' || case when length((e->>'imdbId')) < 7 then lpad((e->>'imdbId'), 7, '0') else (e->>'imdbId') end)
            when json_type(e, '$.imdbId') = 'DOUBLE' then ('tt' || case when length((trunc((e->>'imdbId')::double)::bigint::varchar)) < 7 then lpad((trunc((e->>'imdbId')::double)::bigint::varchar), 7, '0') else (trunc((e->>'imdbId')::double)::bigint::varchar) end)
            when json_type(e, '$.imdbId') = 'VARCHAR' and regexp_matches(e->>'imdbId', '^[0-9]+$') then ('tt' || case when length((e->>'imdbId')) < 7 then lpad((e->>'imdbId'), 7, '0') else (e->>'imdbId') end)
            else e->>'imdbId' end as imdb_id,
       e->>'type' as kind, coalesce(try_cast(e->>'points' as double), 0.0) as points, try_cast(e->>'rank' as int) as rank
from entries where json_type(e) = 'OBJECT'
