-- What each day's collection of single-source files holds.
with docs as (
  select file_id, file_name, modified_at, body::json as doc
  from landed_files where json_valid(body) and json_type(body::json) in ('ARRAY', 'OBJECT')
)
, named as (
  select *, regexp_extract(file_name, '^(.+)_([0-9]{8})_[0-9]{6}\.json$', 1) as prefix,
         try_strptime(regexp_extract(file_name, '^(.+)_([0-9]{8})_[0-9]{6}\.json$', 2), '%Y%m%d')::date as day
  from docs where json_type(doc) = 'ARRAY'
), first as (
  select * from named where prefix not in ('', 'fresh_data') and day is not null
  qualify row_number() over (partition by file_name order by file_id) = 1
), envelopes as (
  select day, prefix from first, json_each(doc) e where json_type(e.value) = 'OBJECT'
)
select strftime(day, '%Y-%m-%d') as collection_date, strftime(day - interval 7 day, '%Y-%m-%d') as range_start,
       strftime(day, '%Y-%m-%d') as range_end, count(distinct prefix)::int as total_sources, count(*)::bigint as envelopes,
       list_sort(list_distinct(list(prefix))) as categories
from envelopes group by day
