-- The catalog's platform-ruled columns after the platform catalog rule set.
with docs as (
  select file_id, file_name, modified_at, body::json as doc
  from landed_files where json_valid(body) and json_type(body::json) in ('ARRAY', 'OBJECT')
), elems as (
  select d.file_id, d.file_name, d.modified_at, 'array' as shape, e.key::int as batch_pos, e.value as element
  from docs d, json_each(d.doc) e where json_type(d.doc) = 'ARRAY'
  union all
  select d.file_id, d.file_name, d.modified_at, 'results', e.key::int, e.value
  from docs d, json_each(d.doc, '$.results') e
  where json_type(d.doc) = 'OBJECT' and json_type(d.doc, '$.results') = 'ARRAY'
  union all
  select d.file_id, d.file_name, d.modified_at, 'object', 0, d.doc
  from docs d where json_type(d.doc) = 'OBJECT' and not json_exists(d.doc, '$.results')
), batches as (
  select file_id, file_name, modified_at, batch_pos, shape,
         case shape when 'array' then coalesce(element->>'source', 'unknown')
                    when 'results' then coalesce(element->>'source', split_part(file_name, '_', 1))
                    else split_part(file_name, '_', 1) end as source,
         case when shape = 'object' then 'default'
              else coalesce(element->>'type', element->>'endpoint', 'default') end as batch_type,
         element->>'country' as country,
         element->>'_source_category' as category,
         element,
         case when json_exists(element, '$.data') then element->'data' else element end as payload
  from elems where json_type(element) = 'OBJECT'
), counted as (
  select *,
         (case when json_type(payload) = 'ARRAY' then json_array_length(payload)
               when json_type(payload) = 'OBJECT' and json_exists(payload, '$.data')
                 then case when json_type(payload, '$.data') = 'ARRAY' then json_array_length(payload, '$.data') else 1 end
               when json_type(payload) = 'OBJECT' and json_exists(payload, '$.changes')
                 then case when json_type(payload, '$.changes') = 'ARRAY' then json_array_length(payload, '$.changes') else 1 end
               else 1 end)::bigint as record_count
  from batches
), owners as (
  select 'imdb' as kind, regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') as key, max(row_pos) as owner_row from title_master
  where imdb_id is not null and regexp_replace(imdb_id, '^\s+|\s+$', '', 'g') not in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined') group by 2
  union all
  select 'tmdb', tmdb_id::varchar, max(row_pos) from title_master where tmdb_id is not null and tmdb_id <> 0 group by 2
), tmdb_items as (
  select b.file_name, b.batch_pos, i.key::int as item_pos, i.value as item
  from batches b join (select file_name, min(file_id) as file_id from landed_files where starts_with(file_name, 'tmdb_')
     group by file_name order by file_name desc limit 3) n using (file_id), json_each(b.payload, '$.results') i
  where lower(b.source) = 'tmdb' and not contains(b.batch_type, 'genres') and json_type(b.payload, '$.results') = 'ARRAY'
    and json_type(i.value) = 'OBJECT' and try_cast(i.value->>'id' as bigint) <> 0
), tmdb_feed as (
  select 'tmdb' as source, 1 as src, file_name, batch_pos, item_pos, try_cast(item->>'id' as bigint)::varchar as item_key,
         o.owner_row as row_pos,
         try_cast(item->>'popularity' as double) as popularity, try_cast(item->>'vote_average' as double) as vote_average,
         coalesce(nullif(item->>'release_date', ''), nullif(item->>'first_air_date', '')) as premiere,
         item->>'original_language' as original_language, item->>'overview' as overview,
         coalesce(nullif(item->>'title', ''), nullif(item->>'name', '')) as title,
         case when json_type(item, '$.genre_ids') = 'ARRAY' then list_transform(json_extract(item, '$.genre_ids[*]'), lambda g: g->>'$') end as genre_list,
         row_number() over (partition by try_cast(item->>'id' as bigint) order by file_name desc, batch_pos, item_pos) as n
  from tmdb_items left join owners o on o.kind = 'tmdb' and o.key = try_cast(item->>'id' as bigint)::varchar
), disney_items as (
  select b.file_name, b.batch_pos, i.key::int as item_pos, i.value as item
  from batches b join (select file_name, min(file_id) as file_id from landed_files where starts_with(file_name, 'disney_plus_')
     group by file_name order by file_name desc limit 3) n using (file_id), json_each(b.payload, '$.items') i
  where lower(b.source) = 'disney_plus' and b.batch_type = 'titles' and json_type(b.payload, '$.items') = 'ARRAY'
  union all
  select b.file_name, b.batch_pos, 0, b.payload from batches b join (select file_name, min(file_id) as file_id from landed_files where starts_with(file_name, 'disney_plus_')
     group by file_name order by file_name desc limit 3) n using (file_id)
  where lower(b.source) = 'disney_plus' and b.batch_type = 'random_title'
), disney_feed as (
  select 'disney_plus' as source, 2 as src, file_name, batch_pos, item_pos, item->>'imdb_id' as item_key,
         o.owner_row as row_pos,
         try_cast(item->>'imdb_score' as double) as imdb_score, try_cast(item->>'imdb_votes' as bigint) as imdb_votes,
         try_cast(item->>'tmdb_score' as double) as tmdb_score, try_cast(item->>'tmdb_popularity' as double) as tmdb_popularity,
         item->>'age_certification' as age_certification, try_cast(item->>'runtime' as int) as runtime,
         case when json_type(item, '$.genres') = 'ARRAY' then array_to_string(
           list_transform(json_extract(item, '$.genres[*]'), lambda g: g->>'$'), '; ') end as genres,
         'Disney+' as platform_name, item->>'title' as title, item->>'release_year' as premiere,
         item->>'description' as overview,
         case when json_type(item, '$.genres') = 'ARRAY' then list_transform(json_extract(item, '$.genres[*]'), lambda g: g->>'$') end as genre_list,
         row_number() over (partition by item->>'imdb_id' order by file_name desc, batch_pos, item_pos) as n
  from disney_items left join owners o on o.kind = 'imdb' and o.key = regexp_replace((item->>'imdb_id'), '^\s+|\s+$', '', 'g')
  where json_type(item) = 'OBJECT' and item->>'imdb_id' is not null and item->>'imdb_id' <> ''
), fp_items as (
  select b.file_name, b.batch_pos, i.key::int as item_pos, i.value->'data' as rec
  from batches b join (select file_name, min(file_id) as file_id from landed_files where starts_with(file_name, 'flixpatrol_')
     group by file_name order by file_name desc limit 3) n using (file_id), json_each(b.payload, '$.data') i
  where lower(b.source) = 'flixpatrol' and b.batch_type = 'titles' and json_type(b.payload, '$.data') = 'ARRAY'
    and json_type(i.value, '$.data') = 'OBJECT' and rec->>'id' is not null and rec->>'id' <> ''
), fp_recs as (
  select *,
         case when json_type(rec, '$.imdbId') in ('UBIGINT', 'BIGINT') then ('tt' || case when length((rec->>'imdbId')) < 7 then lpad((rec->>'imdbId'), 7, '0') else (rec->>'imdbId') end)
              when json_type(rec, '$.imdbId') = 'DOUBLE' then ('tt' || case when length((trunc((rec->>'imdbId')::double)::bigint::varchar)) < 7 then lpad((trunc((rec->>'imdbId')::double)::bigint::varchar), 7, '0') else (trunc((rec->>'imdbId')::double)::bigint::varchar) end)
              when json_type(rec, '$.imdbId') = 'VARCHAR' and regexp_matches(rec->>'imdbId', '^[0-9]+$') then ('tt' || case when length((rec->>'imdbId')) < 7 then lpad((rec->>'imdbId'), 7, '0') else (rec->>'imdbId') end)
              else rec->>'imdbId' end as imdb_key,
         try_cast(rec->>'tmdbId' as bigint) as tmdb_key
  from fp_items
), fp_feed as (
  select 'flixpatrol' as source, 3 as src, file_name, batch_pos, item_pos, rec->>'id' as item_key,
         coalesce(oi.owner_row, ot.owner_row) as row_pos, oi.owner_row as oi_row, ot.owner_row as ot_row,
         rec->>'id' as flixpatrol_id, try_cast(rec->>'points' as double) as points, try_cast(rec->>'rank' as int) as rank,
         rec->>'premiere' as premiere, try_cast(rec->>'length' as int) as length, try_cast(rec->>'budget' as bigint) as budget,
         rec->>'description' as description, rec->>'title' as title, rec->>'description' as overview,
         null::varchar[] as genre_list,
         row_number() over (partition by rec->>'id' order by file_name desc, batch_pos, item_pos) as n
  from fp_recs left join owners oi on oi.kind = 'imdb' and oi.key = imdb_key
       left join owners ot on ot.kind = 'tmdb' and ot.key = tmdb_key::varchar
), kept as (
  select x.row_pos, 'imdb_score' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         (case when isnan(x.orig) then 'NaN' else x.orig::varchar end) as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.imdb_score as orig, (m.imdb_score is null or isnan(m.imdb_score)) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, imdb_score::double as v from disney_feed where n = 1 and row_pos is not null and not (imdb_score::double is null or isnan(imdb_score::double))) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'imdb_vote_count' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         x.orig::varchar as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.imdb_vote_count as orig, (m.imdb_vote_count is null) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, imdb_votes::bigint as v from disney_feed where n = 1 and row_pos is not null and not (imdb_votes::bigint is null)) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'tmdb_score' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         (case when isnan(x.orig) then 'NaN' else x.orig::varchar end) as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.tmdb_score as orig, (m.tmdb_score is null or isnan(m.tmdb_score)) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, tmdb_score::double as v from disney_feed where n = 1 and row_pos is not null and not (tmdb_score::double is null or isnan(tmdb_score::double))) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'tmdb_popularity' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         (case when isnan(x.orig) then 'NaN' else x.orig::varchar end) as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.tmdb_popularity as orig, (m.tmdb_popularity is null or isnan(m.tmdb_popularity)) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, tmdb_popularity::double as v from disney_feed where n = 1 and row_pos is not null and not (tmdb_popularity::double is null or isnan(tmdb_popularity::double))) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'age_certification' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         x.orig::varchar as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.age_certification as orig, (m.age_certification is null or regexp_replace(m.age_certification, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, age_certification::varchar as v from disney_feed where n = 1 and row_pos is not null and not (age_certification::varchar is null or regexp_replace(age_certification::varchar, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'runtime_minutes' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         x.orig::varchar as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.runtime_minutes as orig, (m.runtime_minutes is null) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, runtime::int as v from disney_feed where n = 1 and row_pos is not null and not (runtime::int is null)) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'genres' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         x.orig::varchar as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.genres as orig, (m.genres is null or regexp_replace(m.genres, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, genres::varchar as v from disney_feed where n = 1 and row_pos is not null and not (genres::varchar is null or regexp_replace(genres::varchar, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
  union all
  select x.row_pos, 'streaming_platform_us' as column_name, x.source, x.src, x.file_name, x.batch_pos, x.item_pos, x.item_key,
         x.orig::varchar as orig_text, x.v::varchar as new_value,
         lag(x.v::varchar) over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as prev,
         row_number() over (partition by x.row_pos order by x.src, x.file_name desc, x.batch_pos, x.item_pos) as kk,
         (x.v is distinct from x.orig) or x.orig_empty as differs_from_orig
  from (select o.*, m.streaming_platform_us as orig, (m.streaming_platform_us is null or regexp_replace(m.streaming_platform_us, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined')) as orig_empty,
               row_number() over (partition by o.row_pos order by o.src, o.file_name desc, o.batch_pos, o.item_pos) as k
        from (select row_pos, source, src, file_name, batch_pos, item_pos, item_key, 'F' as mode, platform_name::varchar as v from disney_feed where n = 1 and row_pos is not null and not (platform_name::varchar is null or regexp_replace(platform_name::varchar, '^\s+|\s+$', '', 'g') in ('', 'None', 'none', 'nan', 'NaN', 'NULL', 'null', 'N/A', 'n/a', '<NA>', 'undefined'))) o join title_master m using (row_pos)) x
  where x.mode = 'O' or (x.k = 1 and x.orig_empty)
), changes as (
  select row_pos, column_name, source, src, file_name, batch_pos, item_pos, item_key,
         case when kk = 1 then orig_text else prev end as old_value, new_value, kk
  from kept where (kk = 1 and differs_from_orig) or (kk > 1 and new_value is distinct from prev)
), change_log as (
  select row_pos, column_name,
         (row_number() over (partition by row_pos, column_name order by src, file_name desc, batch_pos, item_pos))::int as seq,
         source, item_key, old_value, new_value, src, file_name, batch_pos, item_pos
  from changes
), finals as (
  select row_pos, column_name, arg_max(new_value, seq) as value from change_log group by 1, 2
)
select m.row_pos,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'imdb_score')::double, m.imdb_score) as imdb_score,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'imdb_vote_count')::bigint, m.imdb_vote_count) as imdb_vote_count,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'tmdb_score')::double, m.tmdb_score) as tmdb_score,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'tmdb_popularity')::double, m.tmdb_popularity) as tmdb_popularity,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'age_certification')::varchar, m.age_certification) as age_certification,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'runtime_minutes')::int, m.runtime_minutes) as runtime_minutes,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'genres')::varchar, m.genres) as genres,
       coalesce((select f.value from finals f where f.row_pos = m.row_pos and f.column_name = 'streaming_platform_us')::varchar, m.streaming_platform_us) as streaming_platform_us
from title_master m
