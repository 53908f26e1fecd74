with s as (select * from match_scores where prob is not null and split = 'test'),
a as (
  select model, target, count(*) filter (where prob >= 0.5 and label = 1) as tp, count(*) filter (where prob >= 0.5 and label <> 1) as fp,
    count(*) filter (where label = 1) as pos, count(*) as n, avg(((prob >= 0.5)::int = label)::int) as accuracy,
    avg(abs(label - prob)) as mae, avg((label - prob) ^ 2) as mse
  from s group by all),
pairs as (
  select p.model, p.target, avg(case when p.prob > n.prob then 1.0 when p.prob = n.prob then 0.5 else 0 end) as auc
  from s p join s n on p.model = n.model and p.target = n.target and p.label = 1 and n.label = 0 group by all),
d as (select model, target, prob, count(*) filter (where label = 1) as pos, count(*) as n from s group by all),
c as (select *, sum(pos) over w as tp, sum(n) over w as seen, sum(pos) over (partition by model, target) as total
  from d window w as (partition by model, target order by prob desc)),
ap as (select model, target, sum(pos / total * tp / seen) as ap from c group by all),
h as (select run, arg_min(epoch, (val_loss, epoch)) as be, arg_max(loss, epoch) as fl, arg_max(val_loss, epoch) as fv from fit_history group by run)
select a.model, r.run, r.feature_count, a.target, a.accuracy, case when tp + fp = 0 then 0 else tp / (tp + fp) end as precision,
  case when pos = 0 then 0 else tp / pos end as recall, case when tp + fp + pos = 0 then 0 else 2 * tp / (tp + fp + pos) end as f1,
  pairs.auc as roc_auc, case when pos > 0 and pos < n then ap.ap end as pr_auc, mae, mse,
  h.be::int as best_epoch, h.fl as final_train_loss, h.fv as final_val_loss, h.fv - h.fl as overfitting_gap
from a join ap using (model, target) left join pairs using (model, target) left join model_runs r using (model)
  left join h on h.run = r.run and a.model <> 'seq_all_features'
