-- uses: profile_versions
SELECT * EXCLUDE (step, changes, first_created) REPLACE (first_created AS created)
FROM profile_versions WHERE changes QUALIFY step = max(step) OVER (PARTITION BY symbol)
