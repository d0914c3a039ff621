-- Company-follow times 'EEE MMM dd HH:mm:ss UTC|GMT yyyy' parsed as UTC.
with v as (select distinct followed_on as value from company_follows where followed_on is not null),
p as (
    select value, regexp_extract(value,
        '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|GMT) ([0-9]{4})$',
        ['m', 'd', 'hh', 'mi', 'ss', 'z', 'y']) as g
    from v
)
select value,
       case when g.m <> '' then try_cast(
           g.y || '-' || lpad((list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.m))::varchar, 2, '0')
           || '-' || g.d || ' ' || g.hh || ':' || g.mi || ':' || g.ss as timestamp) end as parsed
from p
