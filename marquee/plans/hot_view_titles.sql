-- Titles holding at least 1% of all view-fact rows, with their share and counted views.
with per as (
  select fc_uid, count(*)::bigint as rows, sum(case when views >= 0 then views end)::bigint as total_views
  from view_facts group by fc_uid
), total as (select count(*) as n from view_facts)
select p.fc_uid, p.rows, p.rows / t.n as share, p.total_views
from per p, total t where p.rows >= greatest(0.01 * t.n, 1)
