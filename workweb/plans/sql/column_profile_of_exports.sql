-- Per table and column: declared type, rows, nulls, empty strings and distinct values.
select 'bundles' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from bundles
union all
select 'bundles' as table_name, 'owner' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where owner is null)::bigint as nulls, (count(*) filter (where owner = ''))::bigint as empties, count(distinct owner)::bigint as distinct_values from bundles
union all
select 'bundles' as table_name, 'file_path' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where file_path is null)::bigint as nulls, (count(*) filter (where file_path = ''))::bigint as empties, count(distinct file_path)::bigint as distinct_values from bundles
union all
select 'bundles' as table_name, 'encoding' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where encoding is null)::bigint as nulls, (count(*) filter (where encoding = ''))::bigint as empties, count(distinct encoding)::bigint as distinct_values from bundles
union all
select 'bundles' as table_name, 'exported_at' as column_name, 'timestamp' as data_type, count(*)::bigint as rows, count(*) filter (where exported_at is null)::bigint as nulls, (0)::bigint as empties, count(distinct exported_at)::bigint as distinct_values from bundles
union all
select 'bundles' as table_name, 'landed_at' as column_name, 'timestamp' as data_type, count(*)::bigint as rows, count(*) filter (where landed_at is null)::bigint as nulls, (0)::bigint as empties, count(distinct landed_at)::bigint as distinct_values from bundles
union all
select 'connections' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'first_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where first_name is null)::bigint as nulls, (count(*) filter (where first_name = ''))::bigint as empties, count(distinct first_name)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'last_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where last_name is null)::bigint as nulls, (count(*) filter (where last_name = ''))::bigint as empties, count(distinct last_name)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'url' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where url is null)::bigint as nulls, (count(*) filter (where url = ''))::bigint as empties, count(distinct url)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'email_address' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where email_address is null)::bigint as nulls, (count(*) filter (where email_address = ''))::bigint as empties, count(distinct email_address)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'company' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where company is null)::bigint as nulls, (count(*) filter (where company = ''))::bigint as empties, count(distinct company)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'position' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where position is null)::bigint as nulls, (count(*) filter (where position = ''))::bigint as empties, count(distinct position)::bigint as distinct_values from connections
union all
select 'connections' as table_name, 'connected_on' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where connected_on is null)::bigint as nulls, (count(*) filter (where connected_on = ''))::bigint as empties, count(distinct connected_on)::bigint as distinct_values from connections
union all
select 'invitations' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'from_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where from_name is null)::bigint as nulls, (count(*) filter (where from_name = ''))::bigint as empties, count(distinct from_name)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'to_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where to_name is null)::bigint as nulls, (count(*) filter (where to_name = ''))::bigint as empties, count(distinct to_name)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'sent_at' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where sent_at is null)::bigint as nulls, (count(*) filter (where sent_at = ''))::bigint as empties, count(distinct sent_at)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'message' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where message is null)::bigint as nulls, (count(*) filter (where message = ''))::bigint as empties, count(distinct message)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'direction' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where direction is null)::bigint as nulls, (count(*) filter (where direction = ''))::bigint as empties, count(distinct direction)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'inviter_profile_url' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where inviter_profile_url is null)::bigint as nulls, (count(*) filter (where inviter_profile_url = ''))::bigint as empties, count(distinct inviter_profile_url)::bigint as distinct_values from invitations
union all
select 'invitations' as table_name, 'invitee_profile_url' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where invitee_profile_url is null)::bigint as nulls, (count(*) filter (where invitee_profile_url = ''))::bigint as empties, count(distinct invitee_profile_url)::bigint as distinct_values from invitations
union all
select 'positions' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from positions
union all
select 'positions' as table_name, 'company_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where company_name is null)::bigint as nulls, (count(*) filter (where company_name = ''))::bigint as empties, count(distinct company_name)::bigint as distinct_values from positions
union all
select 'positions' as table_name, 'title' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where title is null)::bigint as nulls, (count(*) filter (where title = ''))::bigint as empties, count(distinct title)::bigint as distinct_values from positions
union all
select 'positions' as table_name, 'description' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where description is null)::bigint as nulls, (count(*) filter (where description = ''))::bigint as empties, count(distinct description)::bigint as distinct_values from positions
union all
select 'positions' as table_name, 'location' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where location is null)::bigint as nulls, (count(*) filter (where location = ''))::bigint as empties, count(distinct location)::bigint as distinct_values from positions
union all
select 'positions' as table_name, 'started_on' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where started_on is null)::bigint as nulls, (count(*) filter (where started_on = ''))::bigint as empties, count(distinct started_on)::bigint as distinct_values from positions
union all
select 'positions' as table_name, 'finished_on' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where finished_on is null)::bigint as nulls, (count(*) filter (where finished_on = ''))::bigint as empties, count(distinct finished_on)::bigint as distinct_values from positions
union all
select 'education' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from education
union all
select 'education' as table_name, 'school_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where school_name is null)::bigint as nulls, (count(*) filter (where school_name = ''))::bigint as empties, count(distinct school_name)::bigint as distinct_values from education
union all
select 'education' as table_name, 'start_date' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where start_date is null)::bigint as nulls, (count(*) filter (where start_date = ''))::bigint as empties, count(distinct start_date)::bigint as distinct_values from education
union all
select 'education' as table_name, 'end_date' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where end_date is null)::bigint as nulls, (count(*) filter (where end_date = ''))::bigint as empties, count(distinct end_date)::bigint as distinct_values from education
union all
select 'education' as table_name, 'notes' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where notes is null)::bigint as nulls, (count(*) filter (where notes = ''))::bigint as empties, count(distinct notes)::bigint as distinct_values from education
union all
select 'education' as table_name, 'degree_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where degree_name is null)::bigint as nulls, (count(*) filter (where degree_name = ''))::bigint as empties, count(distinct degree_name)::bigint as distinct_values from education
union all
select 'education' as table_name, 'activities' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where activities is null)::bigint as nulls, (count(*) filter (where activities = ''))::bigint as empties, count(distinct activities)::bigint as distinct_values from education
union all
select 'languages' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from languages
union all
select 'languages' as table_name, 'name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where name is null)::bigint as nulls, (count(*) filter (where name = ''))::bigint as empties, count(distinct name)::bigint as distinct_values from languages
union all
select 'languages' as table_name, 'proficiency' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where proficiency is null)::bigint as nulls, (count(*) filter (where proficiency = ''))::bigint as empties, count(distinct proficiency)::bigint as distinct_values from languages
union all
select 'certifications' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from certifications
union all
select 'certifications' as table_name, 'name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where name is null)::bigint as nulls, (count(*) filter (where name = ''))::bigint as empties, count(distinct name)::bigint as distinct_values from certifications
union all
select 'certifications' as table_name, 'url' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where url is null)::bigint as nulls, (count(*) filter (where url = ''))::bigint as empties, count(distinct url)::bigint as distinct_values from certifications
union all
select 'certifications' as table_name, 'authority' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where authority is null)::bigint as nulls, (count(*) filter (where authority = ''))::bigint as empties, count(distinct authority)::bigint as distinct_values from certifications
union all
select 'certifications' as table_name, 'started_on' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where started_on is null)::bigint as nulls, (count(*) filter (where started_on = ''))::bigint as empties, count(distinct started_on)::bigint as distinct_values from certifications
union all
select 'certifications' as table_name, 'finished_on' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where finished_on is null)::bigint as nulls, (count(*) filter (where finished_on = ''))::bigint as empties, count(distinct finished_on)::bigint as distinct_values from certifications
union all
select 'certifications' as table_name, 'license_number' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where license_number is null)::bigint as nulls, (count(*) filter (where license_number = ''))::bigint as empties, count(distinct license_number)::bigint as distinct_values from certifications
union all
select 'saved_jobs' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from saved_jobs
union all
select 'saved_jobs' as table_name, 'saved_date' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where saved_date is null)::bigint as nulls, (count(*) filter (where saved_date = ''))::bigint as empties, count(distinct saved_date)::bigint as distinct_values from saved_jobs
union all
select 'saved_jobs' as table_name, 'job_url' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where job_url is null)::bigint as nulls, (count(*) filter (where job_url = ''))::bigint as empties, count(distinct job_url)::bigint as distinct_values from saved_jobs
union all
select 'saved_jobs' as table_name, 'job_title' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where job_title is null)::bigint as nulls, (count(*) filter (where job_title = ''))::bigint as empties, count(distinct job_title)::bigint as distinct_values from saved_jobs
union all
select 'saved_jobs' as table_name, 'company_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where company_name is null)::bigint as nulls, (count(*) filter (where company_name = ''))::bigint as empties, count(distinct company_name)::bigint as distinct_values from saved_jobs
union all
select 'skills' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from skills
union all
select 'skills' as table_name, 'name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where name is null)::bigint as nulls, (count(*) filter (where name = ''))::bigint as empties, count(distinct name)::bigint as distinct_values from skills
union all
select 'company_follows' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from company_follows
union all
select 'company_follows' as table_name, 'organization' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where organization is null)::bigint as nulls, (count(*) filter (where organization = ''))::bigint as empties, count(distinct organization)::bigint as distinct_values from company_follows
union all
select 'company_follows' as table_name, 'followed_on' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where followed_on is null)::bigint as nulls, (count(*) filter (where followed_on = ''))::bigint as empties, count(distinct followed_on)::bigint as distinct_values from company_follows
union all
select 'profiles' as table_name, 'bundle_id' as column_name, 'bigint' as data_type, count(*)::bigint as rows, count(*) filter (where bundle_id is null)::bigint as nulls, (0)::bigint as empties, count(distinct bundle_id)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'first_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where first_name is null)::bigint as nulls, (count(*) filter (where first_name = ''))::bigint as empties, count(distinct first_name)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'last_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where last_name is null)::bigint as nulls, (count(*) filter (where last_name = ''))::bigint as empties, count(distinct last_name)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'maiden_name' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where maiden_name is null)::bigint as nulls, (count(*) filter (where maiden_name = ''))::bigint as empties, count(distinct maiden_name)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'address' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where address is null)::bigint as nulls, (count(*) filter (where address = ''))::bigint as empties, count(distinct address)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'birth_date' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where birth_date is null)::bigint as nulls, (count(*) filter (where birth_date = ''))::bigint as empties, count(distinct birth_date)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'headline' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where headline is null)::bigint as nulls, (count(*) filter (where headline = ''))::bigint as empties, count(distinct headline)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'summary' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where summary is null)::bigint as nulls, (count(*) filter (where summary = ''))::bigint as empties, count(distinct summary)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'industry' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where industry is null)::bigint as nulls, (count(*) filter (where industry = ''))::bigint as empties, count(distinct industry)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'zip_code' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where zip_code is null)::bigint as nulls, (count(*) filter (where zip_code = ''))::bigint as empties, count(distinct zip_code)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'geo_location' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where geo_location is null)::bigint as nulls, (count(*) filter (where geo_location = ''))::bigint as empties, count(distinct geo_location)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'twitter_handles' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where twitter_handles is null)::bigint as nulls, (count(*) filter (where twitter_handles = ''))::bigint as empties, count(distinct twitter_handles)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'websites' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where websites is null)::bigint as nulls, (count(*) filter (where websites = ''))::bigint as empties, count(distinct websites)::bigint as distinct_values from profiles
union all
select 'profiles' as table_name, 'instant_messengers' as column_name, 'string' as data_type, count(*)::bigint as rows, count(*) filter (where instant_messengers is null)::bigint as nulls, (count(*) filter (where instant_messengers = ''))::bigint as empties, count(distinct instant_messengers)::bigint as distinct_values from profiles
