with m as (select id_odsp, date from match_info where id_odsp in (select id_odsp from match_events)),
n as (select count(*) as n from m),
sz as (select 7000 as tr from n),
r as (select id_odsp, row_number() over (order by date nulls last, id_odsp) as rk from m),
train as (select id_odsp from r, sz where rk <= tr),
ev as (select distinct * from match_events where id_odsp in (select id_odsp from train)),
l as (
  select id_odsp,
    (count(*) filter (where is_goal = 1 and time > 45 and side = 1) > 0)::int as h,
    (count(*) filter (where is_goal = 1 and time > 45 and side = 2) > 0)::int as a
  from ev group by id_odsp),
long as (select 'home_scores_next_half' as target, h as label from l union all select 'away_scores_next_half', a from l),
c as (select target, label, count(*) as cnt from long group by all)
select target, label::int as label, cnt::bigint as count,
  case when count(*) over (partition by target) = 1 then 1.0
       else sum(cnt) over (partition by target) / (count(*) over (partition by target) * cnt) end as weight
from c
