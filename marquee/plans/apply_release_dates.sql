-- The catalog after resolved dates are written in (greatest row_pos wins per fc_uid).
with todo as (
  select * from title_master
  where premiere_date = '9999-12-31' or premiere_date_confirmed = false or status in ('Unknown', 'Upcoming')
), pages as (
  select imdb_id, try_strptime(
           nullif(regexp_extract(html, '([0-9]{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})', 1), '') || ' ' ||
           regexp_extract(html, '([0-9]{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})', 2) || ' ' ||
           regexp_extract(html, '([0-9]{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})', 3), '%d %B %Y')::date as page_date,
         row_number() over (partition by imdb_id order by fetched_at desc) as n
  from release_pages
), r as (
  select t.row_pos, t.fc_uid,
         case when t.tmdb_id is not null and t.title_type = 'film' then nullif(trim(f.release_date), '')
              when t.tmdb_id is not null and t.title_type = 'tv_show' and t.season_number is not null
                then nullif(trim(s.air_date), '') end as tmdb_date,
         case when regexp_replace(t.imdb_id, '^\s+|\s+$', '', 'g') like 'tt%' then strftime(p.page_date, '%Y-%m-%d') end
           as imdb_date
  from todo t
  left join film_dates f on f.tmdb_id = t.tmdb_id
  left join season_dates s on s.tmdb_id = t.tmdb_id and s.season_number = t.season_number
  left join pages p on p.imdb_id = regexp_replace(t.imdb_id, '^\s+|\s+$', '', 'g') and p.n = 1
), resolved as (
  select row_pos, fc_uid, coalesce(tmdb_date, imdb_date) as new_date,
         case when tmdb_date is not null then 'TMDB' when imdb_date is not null then 'IMDB' end as source,
         case when coalesce(tmdb_date, imdb_date) is not null then 'FOUND' else 'NOT_FOUND' end as outcome
  from r
), win as (
  select fc_uid, arg_max(new_date, row_pos) as new_date from resolved where outcome = 'FOUND' group by fc_uid
)
select c.row_pos, c.fc_uid,
       case when w.new_date is not null and w.new_date <= '2026-02-15' then 'Released' else c.status end as status,
       coalesce(w.new_date, c.premiere_date) as premiere_date,
       case when w.new_date is not null then true else c.premiere_date_confirmed end as premiere_date_confirmed
from title_master c left join win w using (fc_uid)
