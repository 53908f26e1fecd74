select e.id_event, e.id_odsp, m.date, m.league, m.season, m.ht, m."at", m.fthg, m.ftag,
  case when m.fthg is not null and m.ftag is not null then m.fthg::varchar || '-' || m.ftag::varchar end as final_score
from match_events e left join match_info m on m.id_odsp = e.id_odsp
