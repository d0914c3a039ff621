-- Top employers by colleague pairs n(n-1)/2, over a worked_at_edges view (src, dst).
select dst as company, count(*)::bigint as staff, (count(*) * (count(*) - 1) // 2)::bigint as pairs
from worked_at_edges group by dst having count(*) > 1
order by pairs desc, company limit 10
