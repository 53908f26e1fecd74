select printf('%010d', GAME_ID) as game_id, EVENTNUM,
  (EVENTMSGTYPE = 1 and HOMEDESCRIPTION is not null)::int as home_made, (EVENTMSGTYPE = 1 and VISITORDESCRIPTION is not null)::int as visitor_made,
  (EVENTMSGTYPE = 2 and HOMEDESCRIPTION is not null)::int as home_missed, (EVENTMSGTYPE = 2 and VISITORDESCRIPTION is not null)::int as visitor_missed,
  (EVENTMSGTYPE = 3 and HOMEDESCRIPTION is not null)::int as home_free_throw, (EVENTMSGTYPE = 3 and VISITORDESCRIPTION is not null)::int as visitor_free_throw,
  (EVENTMSGTYPE = 4 and HOMEDESCRIPTION is not null)::int as home_rebound, (EVENTMSGTYPE = 4 and VISITORDESCRIPTION is not null)::int as visitor_rebound,
  (EVENTMSGTYPE = 5 and HOMEDESCRIPTION is not null)::int as home_turnover, (EVENTMSGTYPE = 5 and VISITORDESCRIPTION is not null)::int as visitor_turnover,
  (EVENTMSGTYPE = 6 and HOMEDESCRIPTION is not null)::int as home_foul, (EVENTMSGTYPE = 6 and VISITORDESCRIPTION is not null)::int as visitor_foul,
  (EVENTMSGTYPE in (1, 3) and HOMEDESCRIPTION is not null)::int as home_scoring, (EVENTMSGTYPE in (1, 3) and VISITORDESCRIPTION is not null)::int as visitor_scoring
from plays
