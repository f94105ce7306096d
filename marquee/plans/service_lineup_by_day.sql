-- Line-up of each service per country and day, counted day by day from the spans open at its end.
with entries as (
  select imdb_id, lower(trim(country)) as country, lower(trim(service)) as service, changed_at,
         coalesce(lower(trim(change_type)), '') = 'removed' as removed
  from availability_history
  where lower(trim(service)) <> 'unknown'
), starts as (
  -- A span starts at an entry that shows the title, unless an earlier one has not been followed by a removal.
  select distinct imdb_id, country, service, changed_at as started_at from entries e
  where not removed and not exists (
    select 1 from entries p
    where p.imdb_id = e.imdb_id and p.country = e.country and p.service = e.service and not p.removed and p.changed_at < e.changed_at
      and not exists (
        select 1 from entries r
        where r.imdb_id = e.imdb_id and r.country = e.country and r.service = e.service and r.removed
          and r.changed_at >= p.changed_at and r.changed_at < e.changed_at))
), spans as (
  select s.*, (select min(r.changed_at) from entries r
               where r.imdb_id = s.imdb_id and r.country = s.country and r.service = s.service and r.removed
                 and r.changed_at >= s.started_at) as ended_at
  from starts s
)
, days as (
  select unnest(generate_series((select min(started_at)::date - 1 from spans), (select greatest(max(started_at), max(ended_at))::date from spans), interval 1 day))::date as day
), present as (
  select distinct s.imdb_id, s.country, s.service, d.day
  from spans s join days d on s.started_at::date <= d.day and (s.ended_at is null or s.ended_at::date > d.day)
), changes as (
  select p.country, p.service, p.day, 1 as added, 0 as removed from present p
  where not exists (select 1 from present q where q.imdb_id = p.imdb_id and q.country = p.country and q.service = p.service and q.day = p.day - 1)
  union all
  select p.country, p.service, p.day + 1, 0, 1 from present p
  where p.day < (select max(day) from days)
    and not exists (select 1 from present q where q.imdb_id = p.imdb_id and q.country = p.country and q.service = p.service and q.day = p.day + 1)
)
select c.country, c.service, c.day, sum(added)::bigint as added, sum(removed)::bigint as removed,
       (select count(*) from present p where p.country = c.country and p.service = c.service and p.day = c.day)::bigint as titles
from changes c group by c.country, c.service, c.day
