-- Titles with availability changes in the US: their services, change count and title.
with us as (
  select * from availability_history where lower(trim(country)) = 'us'
)
select imdb_id,
       (select u2.title from us u2 where u2.imdb_id = us.imdb_id and u2.title is not null
        order by u2.changed_at limit 1) as title,
       list_sort(list_distinct(list(service))) as services, count(*)::bigint as changes
from us group by imdb_id
