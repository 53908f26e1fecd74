with ev as (select distinct * from match_events where id_odsp is not null),
g as (
  select id_odsp,
    count(*) filter (where side = 1 and time between 1 and 45 and event_type = 1 and (starts_with(text, 'Goal!') or starts_with(text, 'Own Goal'))) as hg,
    count(*) filter (where side = 2 and time between 1 and 45 and event_type = 1 and (starts_with(text, 'Goal!') or starts_with(text, 'Own Goal'))) as ag
  from ev group by id_odsp),
t as (
  select m.ht as team, g.hg as gf, g.ag as ga from match_info m join g using (id_odsp)
  union all
  select m."at", g.ag, g.hg from match_info m join g using (id_odsp))
select team, avg(gf) as attack, avg(ga) as defence, count(*)::bigint as matches from t group by team
union all
select null, avg(gf), avg(ga), count(*)::bigint from t
