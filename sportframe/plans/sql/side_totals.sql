select side, count(*)::bigint as events, count(*) filter (where is_goal = 1)::bigint as goals,
  count(*) / (select count(*) from match_events) as share
from match_events group by side
