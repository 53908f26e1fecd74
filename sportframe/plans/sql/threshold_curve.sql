with s as (select * from match_scores where prob is not null),
t as (select k / 100.0 as threshold from range(10, 91) r(k)),
g as (select model, split, target, count(*) as n, count(*) filter (where label = 1) as P from s group by all),
c as (
  select g.model, g.split, g.target, t.threshold, g.n, g.P,
    (select count(*) from s where s.model = g.model and s.split = g.split and s.target = g.target and s.prob >= t.threshold and s.label = 1) as tp,
    (select count(*) from s where s.model = g.model and s.split = g.split and s.target = g.target and s.prob >= t.threshold and s.label <> 1) as fp
  from g, t),
m as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when P = 0 then 0 else tp / P end as rc from c)
select model, split, target, threshold, (tp + fp)::bigint as predicted_positive, pr as precision, rc as recall,
  case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1, (tp + (n - P - fp)) / n as accuracy
from m
