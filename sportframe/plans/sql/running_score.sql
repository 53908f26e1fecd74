with ev as (select distinct * from match_events where id_odsp is not null),
grid as (select id_odsp, unnest(range(1, 46)) as minute from (select distinct id_odsp from ev)),
goals as (
  select id_odsp, time as minute,
         count(*) filter (where side = 1) as hg, count(*) filter (where side = 2) as ag
  from ev where is_goal = 1 and time between 1 and 45 group by id_odsp, time),
s as (
  select g.id_odsp, g.minute,
         sum(coalesce(hg, 0)) over w as home_score, sum(coalesce(ag, 0)) over w as away_score
  from grid g left join goals x on x.id_odsp = g.id_odsp and x.minute = g.minute
  window w as (partition by g.id_odsp order by g.minute rows between unbounded preceding and current row))
select id_odsp, minute::int as minute, home_score::bigint as home_score, away_score::bigint as away_score,
       (home_score - away_score)::bigint as score_diff,
       (home_score > away_score)::int as home_leading, (home_score < away_score)::int as away_leading,
       (home_score = away_score)::int as draw
from s
