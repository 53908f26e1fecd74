select (select count(*) from match_events)::bigint as event_rows,
  (select count(*) from match_info)::bigint as match_rows,
  (select count(*) from match_events e left join match_info m on m.id_odsp = e.id_odsp)::bigint as merged_rows,
  (select count(*) from match_events where id_odsp in (select id_odsp from match_info))::bigint as matched_rows,
  (select count(*) from match_events where id_odsp in (select id_odsp from match_info)) / (select count(*) from match_events) as match_rate,
  (select count(distinct id_odsp) from match_events where id_odsp in (select id_odsp from match_info))::bigint as merged_matches
