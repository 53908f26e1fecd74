with ev as (select distinct * from match_events where id_odsp is not null),
grid as (select id_odsp, unnest(range(1, 46)) as minute from (select distinct id_odsp from ev)),
c as (
  select id_odsp, time as minute,
    count(*) filter (where side = 1 and event_type = 4) as hy, count(*) filter (where side = 2 and event_type = 4) as ay,
    count(*) filter (where side = 1 and event_type = 6) as hr, count(*) filter (where side = 2 and event_type = 6) as ar
  from ev where time between 1 and 45 group by id_odsp, time),
r as (
  select g.id_odsp, g.minute,
    sum(coalesce(hy, 0)) over w as hy, sum(coalesce(ay, 0)) over w as ay,
    sum(coalesce(hr, 0)) over w as hr, sum(coalesce(ar, 0)) over w as ar
  from grid g left join c on c.id_odsp = g.id_odsp and c.minute = g.minute
  window w as (partition by g.id_odsp order by g.minute rows between unbounded preceding and current row))
select id_odsp, minute::int as minute, hy::bigint as home_yellow, ay::bigint as away_yellow,
  hr::bigint as home_red, ar::bigint as away_red, (hy + 2 * hr)::bigint as home_card_pressure,
  (ay + 2 * ar)::bigint as away_card_pressure, (hy - ay)::bigint as yellow_diff, (hr - ar)::bigint as red_diff,
  ((hy + 2 * hr) - (ay + 2 * ar))::bigint as card_pressure_diff
from r
