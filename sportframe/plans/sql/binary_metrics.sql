with s as (select *, least(greatest(prob, 1e-15), 1 - 1e-15) as p, (prob >= 0.5) as pred from match_scores where prob is not null),
a as (
  select model, split, target, count(*) as n, count(*) filter (where label = 1) as pos,
    count(*) filter (where pred and label = 1) as tp, count(*) filter (where pred and label <> 1) as fp,
    count(*) filter (where not pred and label <> 1) as tn, count(*) filter (where not pred and label = 1) as fn,
    avg(-(label * ln(p) + (1 - label) * ln(1 - p))) as ll, avg(abs(label - prob)) as mae, avg((label - prob) ^ 2) as mse
  from s group by all),
b as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when tp + fn = 0 then 0 else tp / (tp + fn) end as rc,
  case when tp + fn = 0 then null else tp / (tp + fn) end as tpr, case when tn + fp = 0 then null else tn / (tn + fp) end as tnr from a)
select model, split, target, n::bigint as rows, pos::bigint as positives, (tp + tn) / n as accuracy,
  case when tpr is null then tnr when tnr is null then tpr else (tpr + tnr) / 2 end as balanced_accuracy,
  pr as precision, rc as recall, case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1,
  ll as log_loss, mae, mse, sqrt(mse) as rmse, mse as brier
from b
