with n as (select count(*) as r from match_events),
v as (
  select 'time_out_of_range' as rule, count(*) filter (where time < 0 or time > 130) as c from match_events
  union all select 'side_invalid', count(*) filter (where side is null or side not in (1, 2)) from match_events
  union all select 'goal_negative', count(*) filter (where is_goal < 0) from match_events
  union all select 'order_not_positive', count(*) filter (where sort_order <= 0) from match_events
  union all select 'goal_not_binary', count(*) filter (where is_goal is null or is_goal not in (0, 1)) from match_events
  union all select 'fast_break_not_binary', count(*) filter (where fast_break is null or fast_break not in (0, 1)) from match_events)
select rule, c::bigint as violations, c / n.r as rate from v, n
