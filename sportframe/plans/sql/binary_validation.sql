select 'is_goal' as flag, true as exists, bool_and(is_goal in (0, 1)) filter (where is_goal is not null) as is_binary,
  list_sort(list(distinct is_goal::bigint) filter (where is_goal is not null)) as values,
  count(*) filter (where is_goal is null)::bigint as nulls, count(*) filter (where is_goal = 1)::bigint as positive_rows,
  count(distinct id_odsp) filter (where is_goal = 1)::bigint as positive_matches
from match_events
union all
select 'fast_break', true, bool_and(fast_break in (0, 1)) filter (where fast_break is not null),
  list_sort(list(distinct fast_break::bigint) filter (where fast_break is not null)),
  count(*) filter (where fast_break is null)::bigint, count(*) filter (where fast_break = 1)::bigint,
  count(distinct id_odsp) filter (where fast_break = 1)::bigint
from match_events
union all
select 'is_own_goal', false, null, null, null, null, null
