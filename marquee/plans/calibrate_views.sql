-- View facts with present views scaled by the title type of the latest catalog row.
with types as (select fc_uid, arg_max_null(title_type, row_pos) as title_type from title_master group by fc_uid)
select v.fc_uid, v.country, v.platform, v.period_end, v.views,
       v.views * case when t.title_type = 'tv_show' then 1.072 else 1.0 end as calibrated
from view_facts v left join types t using (fc_uid)
where v.views is not null
