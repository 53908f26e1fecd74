with ev as (select distinct * from match_events where id_odsp is not null),
grid as (select id_odsp, unnest(range(1, 46)) as minute from (select distinct id_odsp from ev)),
counts as (
  select id_odsp, time as minute, count(*) as events,
         count(*) filter (where side = 1) as home_events,
         count(*) filter (where side = 2) as away_events
  from ev where time between 1 and 45 group by id_odsp, time)
select g.id_odsp, g.minute::int as minute,
       coalesce(c.events, 0)::bigint as events,
       coalesce(c.home_events, 0)::bigint as home_events,
       coalesce(c.away_events, 0)::bigint as away_events
from grid g left join counts c on c.id_odsp = g.id_odsp and c.minute = g.minute
