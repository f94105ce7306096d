-- Every usable current figure, each feature looked up among what had landed before its week began.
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
), current as (
  select * from view_reports qualify row_number() over (partition by line_id order by landed_at desc, report_id desc) = 1
), titles as (
  select fc_uid, arg_max_null(tmdb_id, row_pos) as tmdb_id,
         min(case when trim(premiere_date) <> '9999-12-31' and regexp_matches(trim(premiere_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  then try_strptime(trim(premiere_date), '%Y-%m-%d')::date end) as premiere
  from title_master group by fc_uid
), weeks as (
  select distinct c.fc_uid, c.period_end, (c.period_end - 6)::timestamp as cutoff, t.tmdb_id, t.premiere
  from current c left join titles t using (fc_uid)
), cutoffs as (
  select distinct cutoff from weeks
), known as (
  -- The figures as they stood at each cutoff.
  select k.cutoff, r.fc_uid, r.period_end, r.views
  from cutoffs k join view_reports r on r.landed_at < k.cutoff
  qualify row_number() over (partition by k.cutoff, r.line_id order by r.landed_at desc, r.report_id desc) = 1
), past as (
  select w.fc_uid, w.period_end, sum(k.views)::bigint as past_views
  from weeks w join known k on k.cutoff = w.cutoff and k.fc_uid = w.fc_uid and k.period_end < w.period_end and k.views >= 0
  group by all
), popular as (
  select w.fc_uid, w.period_end, d.popularity
  from weeks w join dated d on d.tmdb_id = w.tmdb_id and d.modified_at < w.cutoff
  where d.tmdb_id <> 0 and d.popularity is not null and d.stamp is not null
  qualify row_number() over (partition by w.fc_uid, w.period_end order by d.stamp desc, d.file_id desc, d.batch_pos desc, d.item_pos desc) = 1
), entries as (
  select imdb_id, lower(trim(country)) as country, lower(trim(service)) as service, changed_at,
         coalesce(lower(trim(change_type)), '') = 'removed' as removed
  from availability_history
), last_entries as (
  -- A title is available where the last change up to the cutoff, removals last, is no removal.
  select k.cutoff, e.* from cutoffs k join entries e on e.changed_at <= k.cutoff
  where e.service <> 'unknown'
  qualify row_number() over (partition by k.cutoff, e.imdb_id, e.country, e.service order by e.changed_at desc, e.removed desc) = 1
)
select c.line_id, c.fc_uid, lower(trim(c.country)) as country, lower(trim(c.platform)) as platform, c.period_end, c.views as label,
       (c.period_end - w.premiere)::int as days_since_premiere, p.past_views, q.popularity,
       coalesce(not e.removed, false) as available
from current c join weeks w using (fc_uid, period_end)
left join past p using (fc_uid, period_end)
left join popular q using (fc_uid, period_end)
left join last_entries e on e.cutoff = w.cutoff and e.imdb_id = split_part(c.fc_uid, '_', 1)
  and e.country = lower(trim(c.country)) and e.service = lower(trim(c.platform))
where c.views >= 0 and (w.premiere is null or c.period_end >= w.premiere)
