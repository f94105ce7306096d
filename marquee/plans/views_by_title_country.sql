-- Counted views (present, not negative) per title and normalised country.
select fc_uid, lower(trim(country)) as country, sum(views)::bigint as total_views, count(*)::bigint as rows,
       count(distinct platform)::bigint as platforms, max(period_end) as last_period
from view_facts
where views is not null and views >= 0
group by 1, 2
