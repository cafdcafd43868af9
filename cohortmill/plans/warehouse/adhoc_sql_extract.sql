SELECT * FROM obs_clin WHERE raw_obsclin_name ILIKE '%glasgow%'
