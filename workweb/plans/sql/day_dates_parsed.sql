-- Connection dates 'd MMM yyyy' (after trimming spaces) parsed to dates.
with v as (select distinct connected_on as value from connections where connected_on is not null),
p as (
    select value, regexp_extract(trim(value, ' '),
        '^([0-9]{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{4})$', ['d', 'm', 'y']) as g
    from v
)
select value,
       case when g.d <> '' then try_cast(
           g.y || '-' || lpad((list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.m))::varchar, 2, '0')
           || '-' || lpad(g.d, 2, '0') as date) end as parsed
from p
