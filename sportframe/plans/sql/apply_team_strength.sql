with ev as (select distinct * from match_events where id_odsp is not null),
g as (
  select id_odsp,
    count(*) filter (where side = 1 and time between 1 and 45 and event_type = 1 and (starts_with(text, 'Goal!') or starts_with(text, 'Own Goal'))) as hg,
    count(*) filter (where side = 2 and time between 1 and 45 and event_type = 1 and (starts_with(text, 'Goal!') or starts_with(text, 'Own Goal'))) as ag
  from ev group by id_odsp),
t as (
  select m.ht as team, g.hg as gf, g.ag as ga from match_info m join g using (id_odsp)
  union all
  select m."at", g.ag, g.hg from match_info m join g using (id_odsp)),
st as (select team, avg(gf) as att, avg(ga) as def from t group by team),
gl as (select avg(gf) as att, avg(ga) as def from t),
j as (
  select m.id_odsp, coalesce(h.att, gl.att) as ha, coalesce(h.def, gl.def) as hd,
    coalesce(a.att, gl.att) as aa, coalesce(a.def, gl.def) as ad
  from match_info m left join st h on h.team = m.ht left join st a on a.team = m."at", gl)
select id_odsp, ha as home_attack, hd as home_defence, aa as away_attack, ad as away_defence,
  ha - aa as attack_diff, ad - hd as defence_diff from j
