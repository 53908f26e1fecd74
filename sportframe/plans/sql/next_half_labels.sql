with ev as (select distinct * from match_events where id_odsp is not null),
g as (
  select id_odsp,
         count(*) filter (where is_goal = 1 and time > 45 and side = 1) as h,
         count(*) filter (where is_goal = 1 and time > 45 and side = 2) as a
  from ev group by id_odsp)
select id_odsp, h::bigint as second_half_home_goals, a::bigint as second_half_away_goals,
       (h > 0)::int as home_scores_next_half, (a > 0)::int as away_scores_next_half
from g
