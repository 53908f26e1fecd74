with m as (select id_odsp, date from match_info where id_odsp in (select id_odsp from match_events)),
n as (select count(*) as n from m),
sz as (select 7000 as tr,
              1000 as va,
              1000 as te, n from n),
r as (select id_odsp, row_number() over (order by date nulls last, id_odsp) as rk from m),
s as (select id_odsp, case when rk <= tr then 'train' when rk <= tr + va then 'validation' when rk > n - te then 'test' else 'unused' end as split from r, sz),
e as (select id_odsp, count(*) as rows from match_events group by id_odsp),
j as (select coalesce(s.split, 'none') as split, coalesce(e.id_odsp, s.id_odsp) as id, coalesce(e.rows, 0) as rows
      from e full join s on s.id_odsp = e.id_odsp),
names as (select * from (values ('train'), ('validation'), ('test'), ('unused'), ('none')) v(split))
select names.split, coalesce(count(j.id), 0)::bigint as matches, coalesce(sum(j.rows), 0)::bigint as event_rows
from names left join j on j.split = names.split group by names.split
