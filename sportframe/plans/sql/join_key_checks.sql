with v as (
  select 'event_rows' as "check", (select count(*) from match_events) as value
  union all select 'match_rows', (select count(*) from match_info)
  union all select 'event_keys_distinct', (select count(distinct id_odsp) from match_events)
  union all select 'match_keys_distinct', (select count(distinct id_odsp) from match_info)
  union all select 'event_keys_null', (select count(*) from match_events where id_odsp is null)
  union all select 'match_keys_null', (select count(*) from match_info where id_odsp is null)
  union all select 'match_keys_duplicated', (select count(*) from (select id_odsp from match_info where id_odsp is not null group by id_odsp having count(*) > 1))
  union all select 'event_keys_without_match', (select count(distinct id_odsp) from match_events where id_odsp is not null and id_odsp not in (select id_odsp from match_info where id_odsp is not null))
  union all select 'match_keys_without_events', (select count(distinct id_odsp) from match_info where id_odsp is not null and id_odsp not in (select id_odsp from match_events where id_odsp is not null)))
select "check", value::bigint as value,
  case when "check" in ('event_keys_null', 'match_keys_null', 'match_keys_duplicated') then value = 0 end as passed
from v
