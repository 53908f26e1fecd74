with s as (
  select *, case target when 'home_goal_2h' then 0.47 when 'away_goal_2h' then 0.49 end as th
  from match_scores where prob is not null)
select model, split, target,
  count(*) filter (where label = 1 and prob >= th)::bigint as tp, count(*) filter (where label = 0 and prob < th)::bigint as tn,
  count(*) filter (where label = 0 and prob >= th)::bigint as fp, count(*) filter (where label = 1 and prob < th)::bigint as fn
from s where th is not null group by all
