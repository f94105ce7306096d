-- Entries with IMDb ids of scraped chart files, repeats kept.
with docs as (
  select file_id, body::json as doc from landed_files
  where starts_with(file_name, 'imdb_') and json_valid(body) and json_type(body::json) = 'ARRAY'
), charts as (
  select d.file_id, c.key::int as chart_pos, c.value as chart from docs d, json_each(d.doc) c
  where json_type(c.value) = 'OBJECT' and c.value->>'source' = 'imdb_scrape'
), entries as (
  select c.file_id, c.chart_pos, t.key::int as entry_pos, t.value->>'url' as url, t.value->>'title' as title,
         c.chart->>'page' as chart_type
  from charts c, json_each(c.chart, '$.titles') t
  where json_type(c.chart, '$.titles') = 'ARRAY' and contains(t.value->>'url', '/title/tt')
), charted as (
  select file_id, chart_pos, entry_pos, 'tt' || regexp_extract(url, '/title/tt([0-9]*)', 1) as imdb_id, title, chart_type
  from entries
)
select * from charted
