-- Catalog rows whose premiere is pending or unconfirmed, or whose status is not final.
select row_pos, fc_uid, imdb_id, tmdb_id, title_type, season_number, status, premiere_date,
       premiere_date_confirmed
from title_master
where premiere_date = '9999-12-31' or premiere_date_confirmed = false or status in ('Unknown', 'Upcoming')
