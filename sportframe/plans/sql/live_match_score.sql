select id_odsp, count(*) filter (where is_goal = 1 and side = 1)::bigint as home_goals,
  count(*) filter (where is_goal = 1 and side = 2)::bigint as away_goals,
  max(time) filter (where is_goal = 1 and side in (1, 2))::bigint as last_goal_minute
from (select distinct * from match_events) group by id_odsp
