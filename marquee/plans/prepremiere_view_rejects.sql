-- View facts whose week ends before the earliest valid premiere of their title.
with prem as (
  select fc_uid, min(try_strptime(trim(premiere_date), '%Y-%m-%d')::date) as premiere
  from title_master
  where premiere_date is not null and trim(premiere_date) <> '9999-12-31'
    and regexp_matches(trim(premiere_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  group by fc_uid
)
select v.fc_uid, v.country, v.platform, v.period_end, v.views, p.premiere
from view_facts v join prem p using (fc_uid)
where v.period_end < p.premiere
