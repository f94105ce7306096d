-- The router's record count of each batch against the records its payload unwraps into.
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
, u as (
  select *,
    (case when json_type(payload) = 'ARRAY'
            then len(list_filter(json_extract(payload, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
          when json_type(payload) = 'OBJECT' and json_type(payload, '$.data') = 'ARRAY'
            then len(list_filter(json_extract(payload, '$.data[*]'), lambda e: json_type(e) = 'OBJECT'))
          when json_type(payload) = 'OBJECT' and json_type(payload, '$.results') = 'ARRAY'
            then len(list_filter(json_extract(payload, '$.results[*]'), lambda e: json_type(e) = 'OBJECT'))
          when json_type(payload) = 'OBJECT' then 1 else 0 end)::bigint as unwrapped
  from counted
)
select file_id, batch_pos, record_count, unwrapped, record_count <> unwrapped as differs from u
