with s as (select id_odsp, count(*)::double as n from match_events group by id_odsp)
select count(*)::bigint as groups, avg(n) as mean, stddev_samp(n) as std, min(n) as min,
  quantile_cont(n, 0.01) as p1, quantile_cont(n, 0.05) as p5, quantile_cont(n, 0.5) as p50,
  quantile_cont(n, 0.95) as p95, quantile_cont(n, 0.99) as p99, max(n) as max
from s
