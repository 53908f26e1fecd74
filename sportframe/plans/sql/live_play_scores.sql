with p as (select GAME_ID, PERIOD, EVENTNUM, string_split(replace(SCORE, ' ', ''), '-') as parts
           from (select distinct on (GAME_ID, EVENTNUM) * from plays)),
q as (select *, case when len(parts) = 2 and regexp_full_match(parts[1], '[0-9]+') and regexp_full_match(parts[2], '[0-9]+')
                     then parts[1]::bigint end as v,
                case when len(parts) = 2 and regexp_full_match(parts[1], '[0-9]+') and regexp_full_match(parts[2], '[0-9]+')
                     then parts[2]::bigint end as h from p),
g as (select GAME_ID, count(*) as n, arg_max(v, (PERIOD, EVENTNUM)) filter (where v is not null) as v,
        arg_max(h, (PERIOD, EVENTNUM)) filter (where v is not null) as h from q group by GAME_ID)
select printf('%010d', GAME_ID) as game_id, coalesce(v, 0)::bigint as visitor_score, coalesce(h, 0)::bigint as home_score,
  (coalesce(h, 0) - coalesce(v, 0))::bigint as home_margin, n::bigint as plays from g
