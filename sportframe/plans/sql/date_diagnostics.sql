with m as (select date, file_row_number as rn from read_parquet(getvariable('match_info_path'), file_row_number = true)),
nn as (select date, lag(date) over (order by rn) as prev from m where date is not null)
select (select count(*) from m)::bigint as rows, (select count(*) from m where date is null)::bigint as null_dates,
  (select min(date) from m) as min_date, (select max(date) from m) as max_date,
  (select count(distinct date) from m)::bigint as distinct_dates,
  (select coalesce(bool_and(prev is null or date >= prev), true) from nn) as is_chronological
