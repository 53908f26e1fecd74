with s as (select * from match_scores where prob is not null),
q as (select model, split, target, list_sort(list_distinct([
    quantile_cont(prob, 0.0), quantile_cont(prob, 0.1), quantile_cont(prob, 0.2), quantile_cont(prob, 0.3),
    quantile_cont(prob, 0.4), quantile_cont(prob, 0.5), quantile_cont(prob, 0.6), quantile_cont(prob, 0.7),
    quantile_cont(prob, 0.8), quantile_cont(prob, 0.9), quantile_cont(prob, 1.0)])) as e from s group by all),
b as (
  select s.model, s.split, s.target, s.prob, s.label, q.e,
    greatest(len(list_filter(q.e, lambda x: x < s.prob)), 1) as b
  from s join q using (model, split, target) where len(q.e) >= 2),
a as (select model, split, target, b, any_value(e[b]) as low, any_value(e[b + 1]) as high, avg(prob) as mean_prob,
  avg(label) as event_rate, count(*) as size from b group by model, split, target, b)
select model, split, target, dense_rank() over (partition by model, split, target order by b)::int as bin, low, high,
  mean_prob, event_rate, size::bigint as size from a
