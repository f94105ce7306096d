-- Per title: countries, non-unknown services, entries, the last change, and the title and
-- tmdb id of its earliest entry (ties by source file, then service).
with firsts as (
  select imdb_id, tmdb_id, title,
         row_number() over (partition by imdb_id order by changed_at, source_file, service) as n
  from availability_history
)
select h.imdb_id, f.tmdb_id, f.title,
       count(distinct lower(trim(h.country)))::bigint as countries,
       count(distinct case when h.service <> 'unknown' then h.service end)::bigint as services,
       count(*)::bigint as entries, max(h.changed_at) as last_updated
from availability_history h join firsts f on f.imdb_id = h.imdb_id and f.n = 1
group by h.imdb_id, f.tmdb_id, f.title
