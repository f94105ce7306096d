-- Per service of the lookup: countries offering it, titles changed on it, its last change.
with svc as (
  select lower(trim(service_id)) as service_id, count(distinct lower(trim(country_code)))::bigint as countries
  from country_services group by 1
), h as (
  select lower(trim(service)) as service_id, count(distinct imdb_id)::bigint as titles,
         max(changed_at) as last_change
  from availability_history group by 1
)
select s.service_id, s.countries, coalesce(h.titles, 0)::bigint as titles, h.last_change
from svc s left join h using (service_id)
