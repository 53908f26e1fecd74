with b as (select * from (values (-1, 0), (0, 15), (15, 30), (30, 45), (45, 60), (60, 75), (75, 90), (90, 105), (105, 130)) v(low, high)),
n as (select count(*) as r from match_events),
c as (select b.low, b.high, count(e.time) as rows from b left join match_events e on e.time > b.low and e.time <= b.high group by b.low, b.high),
o as (select count(*) as rows from match_events where time is null or time <= -1 or time > 130)
select '(' || low || ', ' || high || ']' as bucket, low::int as low, high::int as high, rows::bigint as rows, rows / n.r as share from c, n
union all
select null, null, null, o.rows::bigint, o.rows / n.r from o, n where o.rows > 0
