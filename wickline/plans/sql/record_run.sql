SELECT * FROM job_runs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM job_runs) + attempt, id, opened, opened, attempt = 2
FROM (
    SELECT id, unnest([1, 2]) AS attempt,
           unnest([TIMESTAMPTZ '2024-03-31 01:00:00+00', TIMESTAMPTZ '2024-03-31 02:00:00+00']) AS opened
    FROM job_definitions WHERE name = 'market data load'
)
