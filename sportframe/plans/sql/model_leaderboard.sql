with s as (select * from match_scores where prob is not null and split = 'test'),
g as (select model, target, count(*) filter (where label = 1) as P, count(*) filter (where label <> 1) as N from s group by all),
pairs as (
  select p.model, p.target, sum(case when p.prob > n.prob then 1.0 when p.prob = n.prob then 0.5 else 0 end) / count(*) as auc
  from s p join s n on p.model = n.model and p.target = n.target and p.label = 1 and n.label = 0 group by all),
d as (select model, target, prob, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg from s group by all),
c as (select *, sum(pos) over w as tp, sum(neg) over w as fp from d window w as (partition by model, target order by prob desc)),
ap as (select c.model, c.target, sum(pos / g.P * tp / (tp + fp)) as ap from c join g using (model, target) group by all),
m as (
  select g.model, g.target, case when P > 0 and N > 0 then ap.ap end as average_precision,
    case when P > 0 and N > 0 then pairs.auc end as roc_auc
  from g left join ap using (model, target) left join pairs using (model, target))
select target, model, row_number() over (partition by target order by average_precision desc nulls last, roc_auc desc nulls last, model)::int as rank,
  average_precision, roc_auc from m
