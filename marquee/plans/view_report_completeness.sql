-- For every age at which a report landed, each figure's last version of that age or less.
with current as (
  select line_id, lower(trim(platform)) as platform, period_end, greatest(coalesce(views, 0), 0) as views from view_reports
  qualify row_number() over (partition by line_id order by landed_at desc, report_id desc) = 1
), aged as (
  select c.platform, r.landed_at::date - c.period_end as age_days, r.line_id, r.report_id, r.landed_at, greatest(coalesce(r.views, 0), 0) as views
  from view_reports r join current c using (line_id)
), ages as (
  select platform, age_days, count(*) as reports from aged group by all
), known as (
  select a.platform, a.age_days, a.reports, r.line_id, arg_max(r.views, {'t': r.landed_at, 'i': r.report_id}) as views
  from ages a join aged r on r.platform = a.platform and r.age_days <= a.age_days
  group by all
), totals as (
  select platform, sum(views) as total from current group by all
)
select k.platform, k.age_days::int as age_days, k.reports::bigint as reports, sum(k.views)::bigint as known_views,
       sum(k.views)::double / nullif(any_value(t.total), 0)::double as completeness
from known k join totals t using (platform)
group by k.platform, k.age_days, k.reports
