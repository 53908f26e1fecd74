with s as (select * from match_scores where prob is not null),
t as (select k / 100.0 as threshold from range(10, 91) r(k)),
gv as (select model, target, count(*) filter (where label = 1) as P from s where split = 'validation' group by all),
cv as (
  select g.model, g.target, t.threshold, g.P,
    (select count(*) from s where s.split = 'validation' and s.model = g.model and s.target = g.target and s.prob >= t.threshold and s.label = 1) as tp,
    (select count(*) from s where s.split = 'validation' and s.model = g.model and s.target = g.target and s.prob >= t.threshold and s.label <> 1) as fp
  from gv g, t),
mv as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when P = 0 then 0 else tp / P end as rc from cv),
fv as (select *, case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1,
  pr >= case target when 'home_goal_2h' then 0.60 when 'away_goal_2h' then 0.55 else 0.55 end as ok from mv),
tuned as (select model, target, threshold from (select *, row_number() over (partition by model, target order by round(f1, 12) desc, threshold) rn from fv) where rn = 1),
cons as (select model, target, threshold from (select *, row_number() over (partition by model, target order by ok desc, round(f1, 12) desc, threshold) rn from fv) where rn = 1),
g as (select distinct model, split, target from s),
modes as (
  select model, split, target, 'default' as mode, 0.5 as threshold from g
  union all select g.model, g.split, g.target, 'tuned', tuned.threshold from g join tuned using (model, target)
  union all select g.model, g.split, g.target, 'constrained', cons.threshold from g join cons using (model, target)
  union all select model, split, target, 'fixed', case target when 'home_goal_2h' then 0.47 else 0.49 end from g where target in ('home_goal_2h', 'away_goal_2h')),
c as (
  select m.*,
    (select count(*) from s where s.model = m.model and s.split = m.split and s.target = m.target and s.prob >= m.threshold and s.label = 1) as tp,
    (select count(*) from s where s.model = m.model and s.split = m.split and s.target = m.target and s.prob >= m.threshold and s.label <> 1) as fp,
    (select count(*) from s where s.model = m.model and s.split = m.split and s.target = m.target and s.prob < m.threshold and s.label <> 1) as tn,
    (select count(*) from s where s.model = m.model and s.split = m.split and s.target = m.target and s.prob < m.threshold and s.label = 1) as fn
  from modes m),
r as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when tp + fn = 0 then 0 else tp / (tp + fn) end as rc from c)
select model, split, target, mode, threshold::double as threshold, (tp + tn) / (tp + tn + fp + fn) as accuracy, pr as precision, rc as recall,
  case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1
from r
