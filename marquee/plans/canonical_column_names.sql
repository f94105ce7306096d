-- Every stored alias resolved to a canonical name: through its lower-cased, stripped form in
-- the alias map (guide 2 over guide 1), else that form when it is canonical, else the name as
-- written in the alias map, else unchanged.
with amap as (
  select alias, arg_max(canonical, guide) as canonical from column_aliases group by alias
), canon as (
  select distinct canonical as form from column_aliases
), names as (
  select distinct alias, lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) as form from column_aliases
)
select n.alias,
       coalesce(f.canonical, case when c.form is not null then n.form end, a.canonical, n.alias) as canonical
from names n
left join amap f on f.alias = n.form
left join canon c on c.form = n.form
left join amap a on a.alias = n.alias
