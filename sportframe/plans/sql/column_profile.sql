with n as (select count(*) as r from match_events),
num as (
  unpivot (select sort_order::double as sort_order, time::double as time, event_type::double as event_type,
      event_type2::double as event_type2, side::double as side, shot_place::double as shot_place,
      shot_outcome::double as shot_outcome, is_goal::double as is_goal, location::double as location,
      bodypart::double as bodypart, assist_method::double as assist_method, situation::double as situation,
      fast_break::double as fast_break from match_events)
  on columns(*) into name col value v),
txt as (
  unpivot (select id_odsp, id_event, text, event_team, opponent, player, player2, player_in, player_out from match_events)
  on columns(*) into name col value v),
types as (select * from (values ('id_odsp', 'string'), ('id_event', 'string'), ('sort_order', 'bigint'), ('time', 'bigint'),
  ('text', 'string'), ('event_type', 'int'), ('event_type2', 'int'), ('side', 'int'), ('event_team', 'string'),
  ('opponent', 'string'), ('player', 'string'), ('player2', 'string'), ('player_in', 'string'), ('player_out', 'string'),
  ('shot_place', 'int'), ('shot_outcome', 'int'), ('is_goal', 'int'), ('location', 'int'), ('bodypart', 'int'),
  ('assist_method', 'int'), ('situation', 'int'), ('fast_break', 'int')) t(col, type)),
a as (
  select col, count(v) as nn, count(distinct v) as d, count(*) filter (where v = 0) as z, avg(v) as mean,
    stddev_samp(v) as std, min(v) as mn, quantile_cont(v, 0.01) as p1, quantile_cont(v, 0.05) as p5,
    quantile_cont(v, 0.5) as p50, quantile_cont(v, 0.95) as p95, quantile_cont(v, 0.99) as p99, max(v) as mx
  from num group by col),
b as (select col, count(v) as nn, count(distinct v) as d from txt group by col)
select a.col as "column", t.type, a.nn::bigint as non_null, (n.r - a.nn)::bigint as missing, (n.r - a.nn) / n.r as missing_rate,
  a.d::bigint as "distinct", a.z::bigint as zeros, a.z / n.r as zero_rate, mean, std, mn as min, p1, p5, p50, p95, p99, mx as max
from a join types t using (col), n
union all
select b.col, t.type, b.nn::bigint, (n.r - b.nn)::bigint, (n.r - b.nn) / n.r, b.d::bigint, null, null, null, null, null,
  null, null, null, null, null, null
from b join types t using (col), n
