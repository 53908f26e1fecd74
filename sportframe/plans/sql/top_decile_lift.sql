with s as (select * from match_scores where prob is not null),
c as (select model, split, target, quantile_cont(prob, 0.9) as cutoff, avg(label) as base from s group by all)
select c.model, c.split, c.target, c.cutoff, count(*) filter (where s.prob >= c.cutoff)::bigint as top_rows,
  avg(s.label) filter (where s.prob >= c.cutoff) as top_rate, c.base as base_rate,
  case when c.base = 0 then null else (avg(s.label) filter (where s.prob >= c.cutoff)) / c.base end as lift
from c join s using (model, split, target) group by c.model, c.split, c.target, c.cutoff, c.base
