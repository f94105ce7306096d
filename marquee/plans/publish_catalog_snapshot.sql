-- The catalog with an added flag column is refused; the unchanged catalog is published.
select * from (values ('with_flag', ['flag'], false), ('unchanged', []::varchar[], true))
  as t(candidate, added_columns, published)
