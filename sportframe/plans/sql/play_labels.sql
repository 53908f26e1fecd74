with s as (select distinct * from shots),
m as (select p.*, s.SHOT_TYPE, s.SHOT_MADE_FLAG, s.GAME_EVENT_ID is not null as has
      from plays p left join s on s.GAME_ID = p.GAME_ID and s.GAME_EVENT_ID = p.EVENTNUM)
select printf('%010d', GAME_ID) as game_id, EVENTNUM,
  (EVENTMSGTYPE = 1)::int as is_made, (EVENTMSGTYPE = 2)::int as is_missed, (EVENTMSGTYPE = 3)::int as is_free_throw,
  (EVENTMSGTYPE = 4)::int as is_rebound, (EVENTMSGTYPE = 5)::int as is_turnover, (EVENTMSGTYPE = 6)::int as is_foul,
  (EVENTMSGTYPE in (1, 2))::int as is_attempt, (EVENTMSGTYPE in (1, 3))::int as scoring_event, has::int as has_shot_chart,
  coalesce(has and SHOT_MADE_FLAG = 1, false)::int as shot_made,
  (case when has and SHOT_MADE_FLAG = 1 and starts_with(SHOT_TYPE, '3PT') then 3 when has and SHOT_MADE_FLAG = 1 then 2 else 0 end)::int as shot_points
from m
