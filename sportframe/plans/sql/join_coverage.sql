with s as (select distinct * from shots),
m as (select p.*, s.SHOT_TYPE, s.SHOT_MADE_FLAG, s.SHOT_DISTANCE from plays p left join s on s.GAME_ID = p.GAME_ID and s.GAME_EVENT_ID = p.EVENTNUM),
n as (select count(*) as r from m)
select 'HOMEDESCRIPTION' as "column", true as present, count(HOMEDESCRIPTION)::bigint as non_null, count(HOMEDESCRIPTION) / any_value(n.r) as rate from m, n
union all select 'VISITORDESCRIPTION', true, count(VISITORDESCRIPTION)::bigint, count(VISITORDESCRIPTION) / any_value(n.r) from m, n
union all select 'SCORE', true, count(SCORE)::bigint, count(SCORE) / any_value(n.r) from m, n
union all select 'PLAYER1_NAME', true, count(PLAYER1_NAME)::bigint, count(PLAYER1_NAME) / any_value(n.r) from m, n
union all select 'SHOT_TYPE', true, count(SHOT_TYPE)::bigint, count(SHOT_TYPE) / any_value(n.r) from m, n
union all select 'SHOT_MADE_FLAG', true, count(SHOT_MADE_FLAG)::bigint, count(SHOT_MADE_FLAG) / any_value(n.r) from m, n
union all select 'SHOT_DISTANCE', true, count(SHOT_DISTANCE)::bigint, count(SHOT_DISTANCE) / any_value(n.r) from m, n
union all select 'game_clock_start', false, 0::bigint, 0.0
