with req as (select distinct regexp_extract(file_name, '^(\d+)\.json$', 1)::bigint as g from tracking_docs
             where regexp_matches(file_name, '^\d+\.json$'))
select printf('%010d', req.g) as game_id, exists (select 1 from plays where GAME_ID = req.g) as found,
  (select count(*) from plays where GAME_ID = req.g)::bigint as plays, (select count(*) from shots where GAME_ID = req.g)::bigint as shots
from req
