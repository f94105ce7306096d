-- Every view fact with the declared rules it fails, in rule order.
select v.fc_uid, v.country, v.platform, v.period_end, v.views,
       list_filter([
         case when coalesce(regexp_matches(split_part(v.fc_uid, '_', 1), '^tt[0-9]{7,}$'), false) then null else 'imdb_id' end,
         case when v.views is not null and v.views >= 0 then null else 'views' end,
         case when exists (select 1 from title_master t where t.fc_uid = v.fc_uid) then null else 'title' end
       ], lambda x: x is not null) as failed,
       len(list_filter([
         case when coalesce(regexp_matches(split_part(v.fc_uid, '_', 1), '^tt[0-9]{7,}$'), false) then null else 'imdb_id' end,
         case when v.views is not null and v.views >= 0 then null else 'views' end,
         case when exists (select 1 from title_master t where t.fc_uid = v.fc_uid) then null else 'title' end
       ], lambda x: x is not null)) = 0 as valid
from view_facts v
