with ev as (select distinct * from match_events where id_odsp is not null),
sh as (
  select id_odsp, case when side = 1 then 1 else 0 end as is_home, count(*) as g
  from ev where is_goal = 1 and time > 45 and side in (1, 2) group by all),
t0 as (
  select id_odsp, 1 as is_home, ht as team, date, coalesce(fthg, 0) as gf, coalesce(ftag, 0) as ga from match_info
  union all
  select id_odsp, 0, "at", date, coalesce(ftag, 0), coalesce(fthg, 0) from match_info),
tr as (
  select t0.*, (case when gf > ga then 3 when gf = ga then 1 else 0 end) as pts,
    (ga = 0)::int as cs, (gf > 0)::int as sc, coalesce(sh.g, 0) as shg
  from t0 left join sh using (id_odsp, is_home) where t0.date is not null),
r as (select *, row_number() over (partition by team order by date, id_odsp, is_home) as rn from tr),
s as (select t.*, (select count(*) from tr x where x.team = t.team and x.date < t.date) as st from tr t),
h as (
  select s.id_odsp, s.is_home, s.st - r.rn as back, r.gf, r.ga, r.shg, r.pts, r.cs, r.sc, r.date as hd
  from s join r on r.team = s.team and r.rn between s.st - 9 and s.st),
a as (
  select id_odsp, is_home,
    avg(gf) filter (where back < 5) as gf5, avg(ga) filter (where back < 5) as ga5,
    avg(shg) filter (where back < 5) as sh5, sum(pts) filter (where back < 5) as p5,
    avg(cs) filter (where back < 5) as cs5, avg(sc) filter (where back < 5) as sc5,
    avg(gf) as gf10, avg(ga) as ga10, avg(shg) as sh10, sum(pts) as p10, avg(cs) as cs10, avg(sc) as sc10,
    max(hd) as last_history_date
  from h group by id_odsp, is_home)
select s.id_odsp, s.is_home::int as is_home, s.team,
  coalesce(gf5, 0)::double as avg_goals_for_5, coalesce(ga5, 0)::double as avg_goals_against_5,
  coalesce(sh5, 0)::double as avg_second_half_goals_5, coalesce(p5, 0)::double as points_5,
  coalesce(cs5, 0)::double as clean_sheet_rate_5, coalesce(sc5, 0)::double as scored_rate_5,
  coalesce(gf10, 0)::double as avg_goals_for_10, coalesce(ga10, 0)::double as avg_goals_against_10,
  coalesce(sh10, 0)::double as avg_second_half_goals_10, coalesce(p10, 0)::double as points_10,
  coalesce(cs10, 0)::double as clean_sheet_rate_10, coalesce(sc10, 0)::double as scored_rate_10,
  s.st::bigint as history_matches, a.last_history_date
from s left join a using (id_odsp, is_home)
