with ev as (select distinct * from match_events where id_odsp is not null),
grid as (select id_odsp, unnest(range(1, 91)) as minute from (select distinct id_odsp from ev)),
e as (select id_odsp, least(greatest(time, 1), 90) as minute, side, event_type, event_type2 from ev where time is not null),
r as (
  select g.id_odsp, g.minute,
    (select max(e.minute) from e where e.id_odsp = g.id_odsp and e.minute <= g.minute and e.side = 1 and e.event_type = 1) as ha,
    (select max(e.minute) from e where e.id_odsp = g.id_odsp and e.minute <= g.minute and e.side = 2 and e.event_type = 1) as aa,
    (select max(e.minute) from e where e.id_odsp = g.id_odsp and e.minute <= g.minute and e.side = 1 and e.event_type2 = 12) as hk,
    (select max(e.minute) from e where e.id_odsp = g.id_odsp and e.minute <= g.minute and e.side = 2 and e.event_type2 = 12) as ak
  from grid g)
select id_odsp, minute::int as minute,
  (minute - coalesce(ha, 0))::bigint as home_minutes_since_attempt,
  (minute - coalesce(aa, 0))::bigint as away_minutes_since_attempt,
  (minute - coalesce(hk, 0))::bigint as home_minutes_since_key_pass,
  (minute - coalesce(ak, 0))::bigint as away_minutes_since_key_pass
from r
