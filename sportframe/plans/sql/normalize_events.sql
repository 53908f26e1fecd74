with e as (select *, row_number() over (partition by id_odsp order by file_row_number) as pos
           from read_parquet(getvariable('match_events_path'), file_row_number = true))
select id_odsp as match_id, id_event, least(greatest(time, 1), 90)::bigint as time, coalesce(sort_order, pos)::bigint as sort_order,
  coalesce(text, '') as text, coalesce(event_type = 1, false)::int as is_attempt,
  coalesce(event_type = 1 and (starts_with(text, 'Goal!') or starts_with(text, 'Own Goal')), false)::int as is_goal_text,
  coalesce(event_type2 = 12, false)::int as is_key_pass
from e where time is not null
