with n as (select count(*) as r from match_events),
d as (select count(*) as r from (select distinct * from match_events)),
i as (select id_event, count(*) as c from match_events group by id_event)
select n.r::bigint as rows_before, (n.r - d.r)::bigint as surplus_rows_before, d.r::bigint as rows_after,
  0::bigint as surplus_rows_after, (n.r - (select count(*) from i))::bigint as surplus_ids,
  (select count(*) from i where c > 1)::bigint as ids_repeated,
  (select coalesce(sum(c), 0) from i where c > 1)::bigint as rows_with_repeated_ids
from n, d
