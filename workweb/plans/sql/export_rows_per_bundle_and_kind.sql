-- Rows per bundle and export kind, with the bundle's owner and encoding.
with counts as (
    select bundle_id, 'connections' as kind, count(*) as n from connections group by all
    union all select bundle_id, 'invitations', count(*) from invitations group by all
    union all select bundle_id, 'positions', count(*) from positions group by all
    union all select bundle_id, 'education', count(*) from education group by all
    union all select bundle_id, 'languages', count(*) from languages group by all
    union all select bundle_id, 'certifications', count(*) from certifications group by all
    union all select bundle_id, 'saved_jobs', count(*) from saved_jobs group by all
    union all select bundle_id, 'skills', count(*) from skills group by all
    union all select bundle_id, 'company_follows', count(*) from company_follows group by all
    union all select bundle_id, 'profiles', count(*) from profiles group by all
)
select c.bundle_id, c.kind, b.owner, b.encoding, c.n::bigint as rows
from counts c join bundles b using (bundle_id)
