-- The last popularity of every title and day, next to that of its latest earlier day.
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
         case when json_exists(element, '$.data') then element->'data' else element end as payload
  from elems where json_type(element) = 'OBJECT'
), items as (
  select b.file_id, b.file_name, b.modified_at, b.batch_pos, i.key::int as item_pos, i.value as item
  from batches b, json_each(b.payload, '$.results') i
  where lower(b.source) = 'tmdb' and not contains(b.batch_type, 'genres') and json_type(b.payload, '$.results') = 'ARRAY'
    and json_type(i.value) = 'OBJECT'
), dated as (
  select try_cast(item->>'id' as bigint) as tmdb_id, try_cast(item->>'popularity' as double) as popularity, file_id, batch_pos, item_pos, modified_at,
         try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') as stamp
  from items
), days as (
  select tmdb_id, stamp::date as day, popularity from dated
  where tmdb_id <> 0 and popularity is not null and stamp is not null
  qualify row_number() over (partition by tmdb_id, stamp::date order by stamp desc, file_id desc, batch_pos desc, item_pos desc) = 1
)
select d.tmdb_id, d.day, d.popularity, p.popularity as previous, (d.day - p.day)::int as days_since, d.popularity - p.popularity as change
from days d left join days p on p.tmdb_id = d.tmdb_id
  and p.day = (select max(e.day) from days e where e.tmdb_id = d.tmdb_id and e.day < d.day)
