with s as (select * from match_scores where prob is not null),
d as (
  select model, split, target, prob, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg
  from s group by all),
c as (
  select *, sum(pos) over w as tp, sum(neg) over w as fp,
    sum(pos) over (partition by model, split, target) as P, sum(neg) over (partition by model, split, target) as N
  from d window w as (partition by model, split, target order by prob desc))
select model, split, target, prob as threshold, case when P > 0 then tp / P end as tpr, case when N > 0 then fp / N end as fpr,
  tp / (tp + fp) as precision, case when P > 0 then tp / P end as recall
from c
