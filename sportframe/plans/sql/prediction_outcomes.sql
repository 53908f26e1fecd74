with s as (
  select *, case target when 'home_goal_2h' then 0.47 when 'away_goal_2h' then 0.49 end as threshold
  from match_scores where prob is not null)
select model, split, target, id_odsp, label, prob, threshold, (prob >= threshold)::int as predicted,
  case when label = 1 and prob >= threshold then 'TP' when label = 0 and prob < threshold then 'TN'
       when label = 0 and prob >= threshold then 'FP' when label = 1 and prob < threshold then 'FN' end as outcome
from s where threshold is not null
