-- Counted views, distinct titles and summed viewing hours per platform and week.
select platform, period_end, sum(views)::bigint as total_views, count(distinct fc_uid)::bigint as titles,
       sum(hours_viewed) as hours
from view_facts
where views is not null and views >= 0
group by 1, 2
