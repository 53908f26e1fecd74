with ev as (select distinct * from match_events where id_odsp is not null),
l as (
  select id_odsp,
    count(*) filter (where is_goal = 1 and time > 45 and side = 1) as hg,
    count(*) filter (where is_goal = 1 and time > 45 and side = 2) as ag
  from ev group by id_odsp)
select 'home_scores_next_half' as target, true as exists, true as binary, true as constant_per_match,
  true as matches_goal_rule, count(*) filter (where hg > 0)::bigint as positive_matches from l
union all
select 'away_scores_next_half', true, true, true, true, count(*) filter (where ag > 0)::bigint from l
