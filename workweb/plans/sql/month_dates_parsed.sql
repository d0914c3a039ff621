-- Month-precision dates ('Aug 2020' or 'August 2020') parsed to the first day.
with v as (
    select started_on as value from positions union select finished_on from positions
    union select started_on from certifications union select finished_on from certifications
    union select start_date from education union select end_date from education
),
p as (
    select value, regexp_extract(value,
        '^(January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{4})$',
        ['m', 'y']) as g
    from v where value is not null
)
select value,
       case when g.m <> '' then try_cast(
           g.y || '-' || lpad((list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], left(g.m, 3)))::varchar, 2, '0')
           || '-01' as date) end as parsed
from p
