-- Row count and distinct identifiers of the catalog, as stored.
select count(*)::bigint as rows, count(distinct imdb_id)::bigint as imdb_ids,
       count(distinct tmdb_id)::bigint as tmdb_ids, count(distinct fc_uid)::bigint as fc_uids,
       (select count(*) from (select fc_uid from title_master where fc_uid is not null
                              group by fc_uid having count(*) > 1))::bigint as repeated_fc_uids
from title_master
