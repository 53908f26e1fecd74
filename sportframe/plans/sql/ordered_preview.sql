select id_odsp, id_event, sort_order, "time", text, event_type, event_type2, side, event_team, opponent, player, player2, player_in, player_out, shot_place, shot_outcome, is_goal, location, bodypart, assist_method, situation, fast_break
from match_events
order by
  id_odsp nulls last,
  sort_order nulls last,
  id_event nulls last,
  "time" nulls last,
  text nulls last,
  event_type nulls last,
  event_type2 nulls last,
  side nulls last,
  event_team nulls last,
  opponent nulls last,
  player nulls last,
  player2 nulls last,
  player_in nulls last,
  player_out nulls last,
  shot_place nulls last,
  shot_outcome nulls last,
  is_goal nulls last,
  location nulls last,
  bodypart nulls last,
  assist_method nulls last,
  situation nulls last,
  fast_break nulls last
limit 20
