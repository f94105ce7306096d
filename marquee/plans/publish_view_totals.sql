-- Current figures of catalog titles from their premiere on, calibrated and summed.
with current as (
  select * from view_reports qualify row_number() over (partition by line_id order by landed_at desc, report_id desc) = 1
), titles as (
  select fc_uid, arg_max_null(title_type, row_pos) as title_type,
         min(case when trim(premiere_date) <> '9999-12-31' and regexp_matches(trim(premiere_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  then try_strptime(trim(premiere_date), '%Y-%m-%d')::date end) as premiere
  from title_master group by fc_uid
)
select c.fc_uid,
       case when lower(trim(c.country)) in ('us', 'cn', 'in', 'gb', 'br', 'de', 'jp', 'fr', 'ca', 'mx', 'au', 'es', 'it', 'kr', 'nl',
                                            'se', 'sg', 'hk', 'ie', 'ru', 'tr')
            then lower(trim(c.country)) else 'row' end as country,
       lower(trim(c.platform)) as platform,
       sum(c.views * case when t.title_type = 'tv_show' then 1.072::double else 1.0::double end) as views
from current c join titles t using (fc_uid)
where c.views >= 0 and (t.premiere is null or c.period_end >= t.premiere)
group by all
