-- Mean, min, max and count above zero of four title signal scores.
with docs as (
  select file_id, file_name, modified_at, body::json as doc
  from landed_files where json_valid(body) and json_type(body::json) in ('ARRAY', 'OBJECT')
    and file_id = (select arg_max(file_id, (modified_at, file_id)) from landed_files
                   where starts_with(file_name, 'fresh_data_') and json_valid(body))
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
, sitems as (
  select b.file_id, b.batch_pos, i.key::int as item_pos, b.batch_type, i.value as item
  from batches b, json_each(b.payload, '$.results') i
  where lower(b.source) = 'tmdb' and json_type(b.payload, '$.results') = 'ARRAY' and json_type(i.value) = 'OBJECT'
), sig as (
  select *, try_cast(item->>'id' as bigint) as tmdb_id,
         case when json_exists(item, '$.title') then item->>'title' when json_exists(item, '$.name') then item->>'name'
              else '' end as title,
         case when json_exists(item, '$.popularity') then try_cast(item->>'popularity' as double) else 0 end as popularity,
         case when json_exists(item, '$.vote_average') then try_cast(item->>'vote_average' as double) else 0 end as vote_average,
         case when json_exists(item, '$.vote_count') then try_cast(item->>'vote_count' as bigint) else 0 end as vote_count
  from sitems
), best as (
  select *, row_number() over (partition by tmdb_id order by popularity desc nulls last, batch_pos, item_pos) as n from sig
), buzz as (
  select tmdb_id, title, popularity, vote_average, vote_count,
         case when popularity is null or isnan(popularity) then null
              else least(greatest(popularity / 10, 0), 100) end as abs_social_buzz,
         case when batch_type in ('trending_movies_week', 'trending_tv_week') then 1.5 else 0.5 end as abs_trend_velocity
  from best where n = 1
), changes as (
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
), avail as (
  select tmdb_id,
         arg_min(title, (file_id, batch_pos, change_pos)) filter (where title is not null) as title,
         count(distinct country)::bigint as countries, count(distinct service)::bigint as services,
         least(greatest(5 * count(distinct service) + 2 * count(distinct country), 0), 100)::double as abs_availability_score
  from res where tmdb_id is not null group by tmdb_id
), rentries as (
  select b.file_id, b.batch_pos, i.key::int as item_pos,
         case when json_type(i.value, '$.data') = 'OBJECT' then i.value->'data' else i.value end as e
  from batches b, json_each(b.payload, '$.data') i
  where lower(b.source) = 'flixpatrol' and json_type(b.payload, '$.data') = 'ARRAY'
), rk as (
  select file_id, batch_pos, item_pos, e->>'title' as title,
         try_cast(coalesce(e->>'tmdb_id', e->>'tmdbId') as bigint) as tmdb_id,
         case when json_type(e, '$.imdb_id') = 'VARCHAR' then e->>'imdb_id'
              when json_type(e, '$.imdbId') in ('UBIGINT', 'BIGINT') then ('tt' || case when length((e->>'imdbId')) < 7 then lpad((e->>'imdbId'), 7, '0') else (e->>'imdbId') end)
              when json_type(e, '$.imdbId') = 'DOUBLE' then ('tt' || case when length((trunc((e->>'imdbId')::double)::bigint::varchar)) < 7 then lpad((trunc((e->>'imdbId')::double)::bigint::varchar), 7, '0') else (trunc((e->>'imdbId')::double)::bigint::varchar) end)
              when json_type(e, '$.imdbId') = 'VARCHAR' and regexp_matches(e->>'imdbId', '^[0-9]+$') then ('tt' || case when length((e->>'imdbId')) < 7 then lpad((e->>'imdbId'), 7, '0') else (e->>'imdbId') end)
              else e->>'imdbId' end as imdb_id,
         coalesce(try_cast(e->>'points' as double), 0.0) as points, try_cast(e->>'rank' as int) as rank
  from rentries where json_type(e) = 'OBJECT'
), ranking as (
  select file_id, batch_pos, item_pos, tmdb_id, imdb_id, title, points,
         least(greatest(case when m > 0 then points / m * 100 else points end, 0), 100) as abs_ranking_buzz,
         case when rank is null then 50.0 else least(greatest(100 - 2 * rank, 0), 100)::double end as abs_decay_position
  from rk, (select max(points) as m from rk)
), joined as (
  select coalesce(b.tmdb_id, r.tmdb_id) as tmdb_id, coalesce(b.title, r.title) as title,
         b.abs_social_buzz, b.abs_trend_velocity, b.vote_average, b.vote_count, r.imdb_id,
         r.abs_ranking_buzz, r.abs_decay_position, r.points
  from buzz b full join ranking r on b.tmdb_id = r.tmdb_id
), assembled as (
  select j.*, a.abs_availability_score from joined j left join avail a on a.tmdb_id = j.tmdb_id
  union all
  select tmdb_id, title, null, null, null, null, null, null, null, null, abs_availability_score from avail
  where not exists (select 1 from buzz) and not exists (select 1 from ranking)
), signals as (
  select tmdb_id, title, coalesce(abs_social_buzz, 0.0) as abs_social_buzz,
         coalesce(abs_trend_velocity, 0.0) as abs_trend_velocity, vote_average, vote_count, imdb_id,
         coalesce(abs_ranking_buzz, 0.0) as abs_ranking_buzz, coalesce(abs_decay_position, 0.0) as abs_decay_position,
         points, coalesce(abs_availability_score, 0.0) as abs_availability_score
  from assembled
), long as (
  select unnest(['abs_social_buzz', 'abs_trend_velocity', 'abs_ranking_buzz', 'abs_availability_score']) as score,
         unnest([abs_social_buzz, abs_trend_velocity, abs_ranking_buzz, abs_availability_score]) as v
  from signals
), names as (
  select unnest(['abs_social_buzz', 'abs_trend_velocity', 'abs_ranking_buzz', 'abs_availability_score']) as score
)
select n.score, avg(l.v) as mean, min(l.v) as min, max(l.v) as max, count_if(l.v > 0)::bigint as above_zero,
       count(l.v)::bigint as rows
from names n left join long l using (score) group by n.score
