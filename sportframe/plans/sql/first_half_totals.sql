with ev as (select distinct * from match_events where id_odsp is not null),
m as (select distinct id_odsp from ev),
h as (select * from ev where time between 1 and 45 and side in (1, 2)),
t as (
  select id_odsp,
    count(*) filter (where side = 1 and event_type = 1) as ha, count(*) filter (where side = 2 and event_type = 1) as aa,
    count(*) filter (where side = 1 and is_goal = 1) as hg, count(*) filter (where side = 2 and is_goal = 1) as ag,
    count(distinct time) filter (where side = 1 and (event_type = 1 or shot_outcome = 1 or event_type2 = 12 or event_type = 2 or location in (3, 9, 10, 11, 12, 13, 14))) as hp,
    count(distinct time) filter (where side = 2 and (event_type = 1 or shot_outcome = 1 or event_type2 = 12 or event_type = 2 or location in (3, 9, 10, 11, 12, 13, 14))) as ap
  from h group by id_odsp)
select m.id_odsp, coalesce(ha, 0)::bigint as home_attempts, coalesce(aa, 0)::bigint as away_attempts,
  coalesce(hp, 0)::bigint as home_pressure_minutes, coalesce(ap, 0)::bigint as away_pressure_minutes,
  coalesce(hg, 0)::bigint as home_goals, coalesce(ag, 0)::bigint as away_goals,
  (coalesce(ha, 0) - coalesce(aa, 0))::bigint as attempts_diff,
  (coalesce(hp, 0) - coalesce(ap, 0))::bigint as pressure_minutes_diff,
  (coalesce(hg, 0) - coalesce(ag, 0))::bigint as goals_diff
from m left join t using (id_odsp)
