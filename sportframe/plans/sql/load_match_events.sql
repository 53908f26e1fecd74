select id_odsp, id_event, sort_order, time, side, event_type, event_type2, is_goal, coalesce(text, '') as text,
  coalesce(player, 'unknown_player') as player
from (select distinct * from match_events)
