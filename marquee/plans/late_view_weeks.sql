-- Weeks before 2026 per title and platform, delayed until their first report.
with weeks as (
  select fc_uid, platform, period_end, count(*) as reports, min(landed_at)::date - period_end as delay, max(landed_at) as last
  from view_reports where period_end < date '2026-01-01' group by fc_uid, platform, period_end
)
select fc_uid, platform, count(*)::bigint as late_weeks, sum(reports)::bigint as late_reports, min(delay)::int as min_delay_days,
       max(delay)::int as max_delay_days, avg(delay) as avg_delay_days, max(last) as last_landed_at
from weeks group by all
