with s as (select *, (prob >= 0.5)::int as pred from match_scores where prob is not null),
g as (select distinct model, split, target from s),
cells as (select * from (values (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
select g.model, g.split, g.target, c.actual::int as actual, c.predicted::int as predicted,
  (select count(*) from s where s.model = g.model and s.split = g.split and s.target = g.target and s.label = c.actual and s.pred = c.predicted)::bigint as count
from g, cells c
