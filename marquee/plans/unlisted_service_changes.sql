-- History entries whose (country, service) the country lookup does not list.
with lookup as (
  select distinct lower(trim(country_code)) as country, lower(trim(service_id)) as service from country_services
), h as (
  select lower(trim(country)) as country, lower(trim(service)) as service, imdb_id from availability_history
)
select h.country, h.service, count(*)::bigint as entries, count(distinct h.imdb_id)::bigint as titles
from h
where h.service <> 'unknown'
  and not exists (select 1 from lookup l where l.country = h.country and l.service = h.service)
group by h.country, h.service
