-- Data class of every batch by source rules, else by the payload's top-level keys.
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
), keyed as (
  select *, case when json_type(payload) = 'OBJECT' then list_transform(json_keys(payload), lambda k: lower(k)) end as keys
  from counted
), classed as (
  select *,
    case
      when lower(source) = 'tmdb' and batch_type in ('trending_movies_week', 'trending_tv_week') then 'trending_data'
      when lower(source) = 'tmdb' and batch_type in ('popular_movies', 'popular_tv', 'top_rated_movies', 'top_rated_tv',
           'upcoming_movies', 'now_playing_movies', 'on_the_air_tv', 'airing_today_tv', 'movie_genres', 'tv_genres')
        then 'title_metadata'
      when lower(source) = 'flixpatrol' and (batch_type in ('rankings', 'points', 'top10') or starts_with(batch_type, 'top10_'))
        then 'viewership_data'
      when lower(source) = 'flixpatrol' then 'flixpatrol_titles'
      when lower(source) = 'streaming_availability' and batch_type in ('countries', 'shows') then 'platform_avail'
      when lower(source) = 'streaming_availability' and batch_type = 'genres' then 'title_metadata'
      when lower(source) = 'streaming_availability' and batch_type = 'new_shows' then 'platform_changes'
      when lower(source) = 'twitter_trends' and batch_type in ('places', 'trends') then 'social_signals'
      when lower(source) = 'seeking_alpha' then 'financial_data'
      when lower(source) = 'reuters' then 'news_events'
      when lower(source) = 'disney_plus' then 'platform_avail'
      when lower(source) = 'imdb' then 'title_metadata'
      when keys is null or len(keys) = 0 then 'unknown'
      when list_has_any(keys, ['views', 'hours_viewed', 'points', 'ranking', 'watch_time']) then 'viewership_data'
      when list_has_any(keys, ['imdb_id', 'tmdb_id', 'title', 'premiere', 'genres']) then 'title_metadata'
      when list_has_any(keys, ['services', 'streaming', 'platform', 'availability', 'countrycode']) then 'platform_avail'
      when list_has_any(keys, ['changes']) then 'platform_changes'
      when list_has_any(keys, ['trending', 'trends', 'hashtags', 'mentions', 'sentiment']) then 'social_signals'
      when list_has_any(keys, ['revenue', 'subscribers', 'stock', 'market_cap', 'earnings']) then 'financial_data'
      else 'unknown' end as data_class
  from keyed
), routed as (
  select *,
    case when data_class <> 'unknown' then null
         when keys is null or len(keys) = 0 then 'unknown_source' else 'unknown_data_type' end as skip_reason,
    case data_class when 'title_metadata' then 'BFD' when 'trending_data' then 'BFD' when 'flixpatrol_titles' then 'BFD'
      when 'viewership_data' then 'VIEWS_TRAINING' when 'platform_avail' then 'COMPONENTS'
      when 'platform_changes' then 'PLATFORM_MASTER' when 'social_signals' then 'ABSTRACT_DATA'
      when 'financial_data' then 'ABSTRACT_DATA' when 'news_events' then 'ABSTRACT_DATA' else 'SKIP' end as target
  from classed
)
select file_id, batch_pos, data_class, skip_reason from routed
