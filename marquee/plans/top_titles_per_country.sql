-- Ten titles with the most counted views per normalised country, with the latest catalog title.
with totals as (
  select lower(trim(country)) as country, fc_uid, sum(views) as total_views
  from view_facts where views is not null and views >= 0
  group by 1, 2
), ranked as (
  select *, row_number() over (partition by country order by total_views desc, fc_uid asc) as rnk
  from totals
), latest as (
  select fc_uid, arg_max_null(title, row_pos) as title from title_master group by fc_uid
)
select r.country, r.rnk::int as rank, r.fc_uid,
       case when l.title is null
              or regexp_replace(l.title, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')
            then null else regexp_replace(l.title, '^\s+|\s+$', '', 'g') end as title,
       r.total_views::bigint as total_views
from ranked r left join latest l using (fc_uid)
where r.rnk <= 10
