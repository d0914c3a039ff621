-- Save and send times 'M/d/yy, h:mm AM' (any white space run as one space) parsed as UTC.
with v as (select saved_date as value from saved_jobs union select sent_at from invitations),
n as (select value, trim(regexp_replace(value, '[\s\x{00A0}\x{202F}]+', ' ', 'g')) as t from v where value is not null),
p as (select value, regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}), ([0-9]{1,2}):([0-9]{2}) (AM|PM)$',
                                   ['mo', 'd', 'y', 'h', 'mi', 'ap']) as g from n)
select value,
       case when g.mo <> '' and try_cast(g.h as int) between 1 and 12 and try_cast(g.mi as int) <= 59 then try_cast(
           (2000 + try_cast(g.y as int))::varchar || '-' || lpad(g.mo, 2, '0') || '-' || lpad(g.d, 2, '0') || ' '
           || lpad(((try_cast(g.h as int) % 12) + case when g.ap = 'PM' then 12 else 0 end)::varchar, 2, '0') || ':' || g.mi || ':00'
           as timestamp) end as parsed
from p
