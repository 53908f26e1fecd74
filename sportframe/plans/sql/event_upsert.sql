with e as (select *, row_number() over (partition by id_event order by file_row_number desc) as rn
           from read_parquet(getvariable('match_events_path'), file_row_number = true))
select id_event, id_odsp, sort_order, time, side, event_type, is_goal, text from e where rn = 1
