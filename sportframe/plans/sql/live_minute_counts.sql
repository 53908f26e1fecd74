select id_odsp, least(greatest(time, 1), 90)::int as minute, count(*)::bigint as events,
  count(*) filter (where is_goal = 1 and side = 1)::bigint as home_goals,
  count(*) filter (where is_goal = 1 and side = 2)::bigint as away_goals
from (select distinct * from match_events) where time is not null group by all
