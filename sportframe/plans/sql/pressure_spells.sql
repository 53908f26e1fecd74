with ev as (select distinct * from match_events where id_odsp is not null),
grid as (select id_odsp, unnest(range(1, 46)) as minute from (select distinct id_odsp from ev)),
p as (
  select id_odsp, time as minute,
         max(case when side = 1 then 1 else 0 end) as h, max(case when side = 2 then 1 else 0 end) as a
  from ev
  where time between 1 and 45 and side in (1, 2)
    and (event_type = 1 or shot_outcome = 1 or event_type2 = 12 or event_type = 2
         or location in (3, 9, 10, 11, 12, 13, 14))
  group by id_odsp, time),
g as (
  select g.id_odsp, g.minute, coalesce(h, 0) as h, coalesce(a, 0) as a
  from grid g left join p on p.id_odsp = g.id_odsp and p.minute = g.minute),
r as (
  select id_odsp, minute,
    sum(h) over (partition by id_odsp order by minute rows between 2 preceding and current row) as h3,
    sum(a) over (partition by id_odsp order by minute rows between 2 preceding and current row) as a3,
    sum(h) over (partition by id_odsp order by minute rows between 4 preceding and current row) as h5,
    sum(a) over (partition by id_odsp order by minute rows between 4 preceding and current row) as a5,
    sum(h) over (partition by id_odsp order by minute rows between 9 preceding and current row) as h10,
    sum(a) over (partition by id_odsp order by minute rows between 9 preceding and current row) as a10
  from g)
select id_odsp, minute::int as minute, h3::bigint as home_pressure_3, a3::bigint as away_pressure_3,
       h5::bigint as home_pressure_5, a5::bigint as away_pressure_5,
       h10::bigint as home_pressure_10, a10::bigint as away_pressure_10,
       (h5 - a5)::bigint as pressure_diff_5, (h5 > a5)::int as home_dominating,
       (h5 < a5)::int as away_dominating, (h5 >= 3)::int as home_strong, (a5 >= 3)::int as away_strong
from r
