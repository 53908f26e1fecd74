with s as (select * from match_scores where prob is not null and split = 'validation'),
t as (select k / 100.0 as threshold from range(10, 91) r(k)),
g as (select model, target, count(*) filter (where label = 1) as P from s group by all),
c as (
  select g.model, g.target, t.threshold, g.P,
    (select count(*) from s where s.model = g.model and s.target = g.target and s.prob >= t.threshold and s.label = 1) as tp,
    (select count(*) from s where s.model = g.model and s.target = g.target and s.prob >= t.threshold and s.label <> 1) as fp
  from g, t),
m as (select *, case when tp + fp = 0 then 0 else tp / (tp + fp) end as pr, case when P = 0 then 0 else tp / P end as rc from c),
f as (select *, case when pr + rc = 0 then 0 else 2 * pr * rc / (pr + rc) end as f1 from m),
r as (select *, row_number() over (partition by model, target order by round(f1, 12) desc, threshold) as rn from f)
select model, target, threshold, f1, pr as precision, rc as recall from r where rn = 1
