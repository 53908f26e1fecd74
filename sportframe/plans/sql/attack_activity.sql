with ev as (select distinct * from match_events where id_odsp is not null),
grid as (select id_odsp, unnest(range(1, 46)) as minute from (select distinct id_odsp from ev)),
act as (
  select id_odsp, time as minute, side,
         (coalesce(event_type = 1, false))::int + (coalesce(event_type2 = 12, false))::int
         + (coalesce(event_type = 2, false))::int
         + (coalesce(location in (3, 9, 10, 11, 12, 13, 14), false))::int
         + (coalesce(location = 1, false))::int as a
  from ev where time between 1 and 45 and side in (1, 2)),
pm as (
  select id_odsp, minute, sum(a) filter (where side = 1) as h, sum(a) filter (where side = 2) as aw
  from act group by id_odsp, minute),
g as (
  select g.id_odsp, g.minute, coalesce(h, 0) as h, coalesce(aw, 0) as aw
  from grid g left join pm on pm.id_odsp = g.id_odsp and pm.minute = g.minute)
select id_odsp, minute::int as minute, h::bigint as home_activity, aw::bigint as away_activity,
       (h + aw)::bigint as total_activity, (h - aw)::bigint as activity_diff,
       sum(h) over (partition by id_odsp order by minute rows between 2 preceding and current row)::bigint as home_activity_3,
       sum(aw) over (partition by id_odsp order by minute rows between 2 preceding and current row)::bigint as away_activity_3,
       sum(h) over (partition by id_odsp order by minute rows between 4 preceding and current row)::bigint as home_activity_5,
       sum(aw) over (partition by id_odsp order by minute rows between 4 preceding and current row)::bigint as away_activity_5,
       sum(h) over (partition by id_odsp order by minute rows between 9 preceding and current row)::bigint as home_activity_10,
       sum(aw) over (partition by id_odsp order by minute rows between 9 preceding and current row)::bigint as away_activity_10
from g
