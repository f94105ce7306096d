-- Rows stored per week end when the facts with present views are appended once.
select period_end, count(*)::bigint as rows from view_facts where views is not null group by 1
