with s as (select * from match_scores where prob is not null),
pairs as (
  select p.model, p.split, p.target,
    sum(case when p.prob > n.prob then 1.0 when p.prob = n.prob then 0.5 else 0 end) as wins, count(*) as np
  from s p join s n on p.model = n.model and p.split = n.split and p.target = n.target and p.label = 1 and n.label = 0
  group by all),
d as (
  select model, split, target, prob, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg
  from s group by all),
c as (
  select *, sum(pos) over w as tp, sum(neg) over w as fp, sum(pos) over (partition by model, split, target) as P
  from d window w as (partition by model, split, target order by prob desc)),
ap as (select model, split, target, sum(pos / P * tp / (tp + fp)) as ap, max(P) as P, sum(neg) as N from c group by all)
select ap.model, ap.split, ap.target,
  case when ap.P > 0 and ap.N > 0 then pairs.wins / pairs.np end as roc_auc,
  case when ap.P > 0 and ap.N > 0 then ap.ap end as average_precision
from ap left join pairs using (model, split, target)
