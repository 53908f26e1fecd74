with e as (select distinct * from match_events),
g as (select id_odsp, count(*) filter (where is_goal = 1 and side = 1) as h, count(*) filter (where is_goal = 1 and side = 2) as a from e group by 1)
select id_odsp, coalesce(g.h, 0)::bigint as event_home_goals, coalesce(g.a, 0)::bigint as event_away_goals, m.fthg as result_home_goals, m.ftag as result_away_goals,
  case when m.ht is null then 'unknown_match' when g.h is null then 'no_events' when m.fthg is null or m.ftag is null then 'no_result'
    when m.fthg = g.h and m.ftag = g.a then 'agree' else 'differ' end as status
from g full join match_info m using (id_odsp)
