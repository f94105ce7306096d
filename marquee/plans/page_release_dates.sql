-- First written 'D Month YYYY' date of each stored page; null when absent or not a real date.
select imdb_id, fetched_at,
       try_strptime(
           nullif(regexp_extract(html, '([0-9]{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})', 1), '') || ' ' ||
           regexp_extract(html, '([0-9]{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})', 2) || ' ' ||
           regexp_extract(html, '([0-9]{1,2})\s+(January|February|March|April|May|June|July|August|September|October|November|December)\s+([0-9]{4})', 3), '%d %B %Y')::date as page_date
from release_pages
