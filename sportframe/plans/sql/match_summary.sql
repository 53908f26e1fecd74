select m.id_odsp, m.date, m.league, m.season, m.ht, m."at", m.fthg, m.ftag,
  coalesce(c.n, 0)::bigint as event_rows, coalesce(c.d, 0)::bigint as distinct_events
from match_info m left join (
  select id_odsp, count(*) as n, count(distinct id_event) as d from match_events group by id_odsp) c
  on c.id_odsp = m.id_odsp
