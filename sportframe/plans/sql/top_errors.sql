with s as (
  select *, case target when 'home_goal_2h' then 0.47 when 'away_goal_2h' then 0.49 end as th
  from match_scores where prob is not null and split = 'test'),
o as (
  select model, target, id_odsp, prob, label,
    case when label = 0 and prob >= th then 'FP' when label = 1 and prob < th then 'FN' end as outcome
  from s where th is not null),
r as (
  select *, row_number() over (partition by model, target, outcome
    order by case when outcome = 'FP' then -prob else prob end, id_odsp) as rank
  from o where outcome is not null)
select model, target, outcome, rank::int as rank, id_odsp, prob, label from r where rank <= 20
