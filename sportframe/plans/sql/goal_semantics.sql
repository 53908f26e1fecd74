with x as (
  select id_odsp, (coalesce(is_goal, 0) = 1)::int as a,
    (event_type = 1 and (starts_with(text, 'Goal!') or starts_with(text, 'Own Goal')))::int as b0
  from match_events),
y as (select id_odsp, a, coalesce(b0, 0) as b from x),
ag as (select count(*) filter (where a = b) as n from y)
select 'is_goal' as definition, sum(a)::bigint as total, count(*) filter (where a <> 0)::bigint as nonzero_rows,
  count(distinct id_odsp) filter (where a = 1)::bigint as matches, (select n from ag)::bigint as agree_rows from y
union all
select 'goal_text', sum(b)::bigint, count(*) filter (where b <> 0)::bigint,
  count(distinct id_odsp) filter (where b = 1)::bigint, (select n from ag)::bigint from y
