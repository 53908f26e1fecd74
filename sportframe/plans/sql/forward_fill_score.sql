with p as (
  select printf('%010d', GAME_ID) as game_id, PERIOD, EVENTNUM, string_split(replace(SCORE, ' ', ''), '-') as parts from plays),
q as (
  select *, case when len(parts) = 2 and regexp_full_match(parts[1], '[0-9]+') and regexp_full_match(parts[2], '[0-9]+')
                 then parts[1]::double end as v,
            case when len(parts) = 2 and regexp_full_match(parts[1], '[0-9]+') and regexp_full_match(parts[2], '[0-9]+')
                 then parts[2]::double end as h
  from p),
f as (
  select game_id, PERIOD, EVENTNUM, v as visitor_parsed, h as home_parsed,
    coalesce(last_value(v ignore nulls) over w, 0) as visitor_score, coalesce(last_value(h ignore nulls) over w, 0) as home_score
  from q window w as (partition by game_id order by PERIOD, EVENTNUM rows between unbounded preceding and current row))
select *, home_score - visitor_score as home_margin from f
