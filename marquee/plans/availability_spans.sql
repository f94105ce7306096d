-- Spans of availability per title, country and service, by looking for each span's first entry and next removal.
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
select imdb_id, country, service, started_at, ended_at from spans
