-- ISO dates 'yyyy-MM-dd' and 'yyyy-MM' (first of the month) parsed to dates.
with v as (
    select connected_on as value from connections
    union select start_date from education union select end_date from education
),
p as (select value, regexp_extract(value, '^([0-9]{4})-([0-9]{2})(-([0-9]{2}))?$', ['y', 'm', 'x', 'd']) as g
      from v where value is not null)
select value,
       case when g.y <> '' then try_cast(g.y || '-' || g.m || '-' || coalesce(nullif(g.d, ''), '01') as date) end as parsed
from p
