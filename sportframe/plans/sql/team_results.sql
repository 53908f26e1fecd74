with t as (
  select id_odsp, 1 as is_home, ht as team, date, coalesce(fthg, 0) as gf, coalesce(ftag, 0) as ga from match_info
  union all
  select id_odsp, 0, "at", date, coalesce(ftag, 0), coalesce(fthg, 0) from match_info)
select id_odsp, is_home::int as is_home, team, date, gf::bigint as goals_for, ga::bigint as goals_against,
  (case when gf > ga then 3 when gf = ga then 1 else 0 end)::int as points,
  (ga = 0)::int as clean_sheet, (gf > 0)::int as scored
from t
