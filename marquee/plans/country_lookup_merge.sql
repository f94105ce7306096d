-- The country and service lookup deep-merged with country payloads, newest file name winning.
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
), countries as (
  select b.file_name, b.batch_pos, c.key as country_key, c.value as cdoc
  from batches b, json_each(b.payload) c
  where lower(b.source) = 'streaming_availability' and b.batch_type = 'countries' and json_type(b.payload) = 'OBJECT'
    and c.key not in ('type', 'source') and json_type(c.value) = 'OBJECT'
), svc as (
  select lower(trim(c.country_key)) as country_code, lower(trim(s.value->>'id')) as service_id,
         s.value->>'name' as service_name, c.file_name, c.batch_pos, s.key::int as svc_pos
  from countries c, json_each(c.cdoc, '$.services') s
  where json_type(c.cdoc, '$.services') = 'ARRAY' and json_type(s.value) = 'OBJECT'
), newest as (
  select country_code, service_id, arg_max_null(service_name, (file_name, batch_pos, svc_pos)) as new_name
  from svc where service_id is not null and service_id <> '' group by 1, 2
), old as (
  select lower(trim(country_code)) as country_code, lower(trim(service_id)) as service_id,
         min(service_name) as old_name
  from country_services group by 1, 2
), merged as (
  select coalesce(o.country_code, n.country_code) as country_code, coalesce(o.service_id, n.service_id) as service_id,
         coalesce(n.new_name, o.old_name) as service_name
  from old o full join newest n on o.country_code = n.country_code and o.service_id = n.service_id
)
select country_code, service_id, service_name,
       (count(distinct service_id) over (partition by country_code))::int as service_count
from merged
