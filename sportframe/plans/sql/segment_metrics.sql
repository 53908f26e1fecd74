with s as (
  select *, case target when 'home_goal_2h' then 0.47 when 'away_goal_2h' then 0.49 end as th
  from match_scores where prob is not null and split = 'test'),
ev as (select distinct * from match_events where id_odsp is not null),
h as (select id_odsp, count(*) filter (where is_goal = 1 and side = 1 and time between 1 and 45) as hg,
             count(*) filter (where is_goal = 1 and side = 2 and time between 1 and 45) as ag from ev group by id_odsp),
j as (
  select s.*, case when h.hg > h.ag then 'home_leading' when h.hg < h.ag then 'away_leading' else 'draw' end as segment
  from s left join h using (id_odsp) where th is not null),
a as (
  select model, target, segment, count(*) as n,
    count(*) filter (where label = 1 and prob >= th) as tp, count(*) filter (where label = 0 and prob < th) as tn,
    count(*) filter (where label = 0 and prob >= th) as fp, count(*) filter (where label = 1 and prob < th) as fn
  from j group by all),
b as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when tp + fn = 0 then 0 else tp / (tp + fn) end as rc from a)
select model, target, segment, n::bigint as rows, (tp + tn) / n as accuracy, pr as precision, rc as recall,
  case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1, tp::bigint as tp, tn::bigint as tn, fp::bigint as fp, fn::bigint as fn
from b
