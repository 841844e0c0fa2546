-- uses: usable_profiles
SELECT * EXCLUDE (fetched_at, payload) FROM usable_profiles
