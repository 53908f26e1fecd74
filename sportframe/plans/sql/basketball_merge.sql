with s as (select distinct * from shots)
select printf('%010d', p.GAME_ID) as game_id, p.GAME_ID::bigint as game_id_int, p.EVENTNUM, p.PERIOD, p.EVENTMSGTYPE,
  p.HOMEDESCRIPTION, p.VISITORDESCRIPTION, p.SCORE, s.PERIOD as PERIOD_shot, s.SHOT_TYPE, s.SHOT_MADE_FLAG, s.SHOT_DISTANCE
from plays p left join s on s.GAME_ID = p.GAME_ID and s.GAME_EVENT_ID = p.EVENTNUM
