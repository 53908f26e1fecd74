with grid as (select id_odsp, unnest(range(1, 46)) as minute from (select distinct id_odsp from match_events where id_odsp is not null))
select id_odsp, minute::int as minute, sin(2 * pi() * minute / 90.0) as time_sin, cos(2 * pi() * minute / 90.0) as time_cos,
  (90 - minute)::int as minutes_left, minute / 45.0 as minute_norm,
  (minute <= 15)::int as early_phase, (minute between 16 and 30)::int as mid_phase, (minute between 31 and 45)::int as late_phase
from grid
