with ev as (select distinct * from match_events where id_odsp is not null),
sh as (
  select id_odsp, case when side = 1 then 1 else 0 end as is_home, count(*) as g
  from ev where is_goal = 1 and time > 45 and side in (1, 2) group by all),
t0 as (
  select id_odsp, 1 as is_home, ht as team, date, coalesce(fthg, 0) as gf, coalesce(ftag, 0) as ga from match_info
  union all
  select id_odsp, 0, "at", date, coalesce(ftag, 0), coalesce(fthg, 0) from match_info),
tr as (
  select t0.*, (case when gf > ga then 3 when gf = ga then 1 else 0 end) as pts, coalesce(sh.g, 0) as shg
  from t0 left join sh using (id_odsp, is_home) where t0.date is not null),
r as (select *, row_number() over (partition by team order by date, id_odsp, is_home) as rn from tr),
s as (select t.*, (select count(*) from tr x where x.team = t.team and x.date < t.date) as st from tr t),
h as (
  select s.id_odsp, s.is_home, s.st - r.rn as back, r.gf, r.ga, r.shg, r.pts
  from s join r on r.team = s.team and r.rn between s.st - 9 and s.st),
a as (
  select id_odsp, is_home,
    coalesce(avg(gf) filter (where back < 5), 0) as gf5, coalesce(avg(ga) filter (where back < 5), 0) as ga5,
    coalesce(sum(pts) filter (where back < 5), 0) as p5, coalesce(avg(shg) filter (where back < 5), 0) as sh5,
    coalesce(avg(gf), 0) as gf10, coalesce(avg(ga), 0) as ga10, coalesce(sum(pts), 0) as p10, coalesce(avg(shg), 0) as sh10
  from h group by id_odsp, is_home),
f as (select s.id_odsp, s.is_home, coalesce(gf5, 0) gf5, coalesce(ga5, 0) ga5, coalesce(p5, 0) p5, coalesce(sh5, 0) sh5,
        coalesce(gf10, 0) gf10, coalesce(ga10, 0) ga10, coalesce(p10, 0) p10, coalesce(sh10, 0) sh10
      from s left join a using (id_odsp, is_home))
select h.id_odsp,
  (h.gf5 - a.gf5)::double as goals_for_diff_5, (h.ga5 - a.ga5)::double as goals_against_diff_5,
  (h.p5 - a.p5)::double as points_diff_5, (h.sh5 - a.sh5)::double as second_half_goals_diff_5,
  (h.gf10 - a.gf10)::double as goals_for_diff_10, (h.ga10 - a.ga10)::double as goals_against_diff_10,
  (h.p10 - a.p10)::double as points_diff_10, (h.sh10 - a.sh10)::double as second_half_goals_diff_10
from f h join f a on a.id_odsp = h.id_odsp and h.is_home = 1 and a.is_home = 0
