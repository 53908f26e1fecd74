with m as (select id_odsp, date from match_info where id_odsp in (select id_odsp from match_events)),
n as (select count(*) as n from m),
sz as (select 7000 as tr,
              1000 as va,
              1000 as te, n from n),
r as (select id_odsp, date, row_number() over (order by date nulls last, id_odsp) as rk from m)
select id_odsp, date, rk::bigint as rank,
  case when rk <= tr then 'train' when rk <= tr + va then 'validation' when rk > n - te then 'test' else 'unused' end as split
from r, sz
