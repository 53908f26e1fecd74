with s as (select *, least(greatest(prob, 1e-15), 1 - 1e-15) as p, (prob >= 0.5) as pred from match_scores where prob is not null and split = 'test'),
a as (
  select model, target, count(*) as n,
    count(*) filter (where pred and label = 1) as tp, count(*) filter (where pred and label <> 1) as fp,
    count(*) filter (where not pred and label <> 1) as tn, count(*) filter (where not pred and label = 1) as fn,
    avg(-(label * ln(p) + (1 - label) * ln(1 - p))) as ll, avg((label - prob) ^ 2) as mse
  from s group by all),
b as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when tp + fn = 0 then 0 else tp / (tp + fn) end as rc from a),
pairs as (
  select p.model, p.target, sum(case when p.prob > n.prob then 1.0 when p.prob = n.prob then 0.5 else 0 end) / count(*) as auc
  from s p join s n on p.model = n.model and p.target = n.target and p.label = 1 and n.label = 0 group by all),
d as (select model, target, prob, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg from s group by all),
c as (select *, sum(pos) over w as tp, sum(neg) over w as fp, sum(pos) over (partition by model, target) as P
      from d window w as (partition by model, target order by prob desc)),
ap as (select model, target, case when max(P) > 0 and sum(neg) > 0 then sum(pos / P * tp / (tp + fp)) end as ap from c group by all),
m as (
  select b.model, b.target, (tp + tn) / n as accuracy, pr as precision, rc as recall,
    case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1, ll as log_loss, mse as brier,
    pairs.auc as roc_auc, ap.ap as average_precision
  from b left join pairs using (model, target) left join ap using (model, target)),
long as (unpivot m on accuracy, precision, recall, f1, log_loss, brier, roc_auc, average_precision into name metric value value)
select o.model, o.target, o.metric, o.value, bl.value as baseline_value, o.value - bl.value as delta
from long o left join long bl on bl.model = 'seq_all_features' and bl.target = o.target and bl.metric = o.metric
where o.model <> 'seq_all_features'
