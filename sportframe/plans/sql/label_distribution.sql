with ev as (select distinct * from match_events where id_odsp is not null),
l as (
  select id_odsp,
    (count(*) filter (where is_goal = 1 and time > 45 and side = 1) > 0)::int as h,
    (count(*) filter (where is_goal = 1 and time > 45 and side = 2) > 0)::int as a
  from ev group by id_odsp),
long as (
  select 'home_scores_next_half' as target, h as value from l
  union all select 'away_scores_next_half', a from l)
select target, value::int as value, count(*)::bigint as matches, (45 * count(*))::bigint as minute_rows,
  count(*) / sum(count(*)) over (partition by target) as share
from long group by target, value
