with e as (select id_odsp, sort_order, time, file_row_number as rn from read_parquet(getvariable('match_events_path'), file_row_number = true)),
x as (
  select id_odsp, sort_order, time,
    last_value(sort_order ignore nulls) over (partition by id_odsp order by rn rows between unbounded preceding and 1 preceding) as po,
    last_value(time ignore nulls) over (partition by id_odsp order by rn rows between unbounded preceding and 1 preceding) as pt,
    count(*) over (partition by id_odsp, sort_order) as same
  from e)
select id_odsp, count(*)::bigint as rows,
  count(*) filter (where sort_order < po)::bigint as decreasing_order,
  count(*) filter (where sort_order is not null and same > 1)::bigint as repeated_order,
  count(*) filter (where time < pt - 5)::bigint as time_drops
from x group by id_odsp
