-- The last landed version of every weekly view figure, and how many versions it has.
select r.line_id, r.report_id, r.fc_uid, r.country, r.platform, r.period_end, r.views, r.landed_at,
       (select count(*) from view_reports v where v.line_id = r.line_id)::bigint as versions
from view_reports r
qualify row_number() over (partition by r.line_id order by r.landed_at desc, r.report_id desc) = 1
