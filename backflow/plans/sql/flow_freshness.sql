-- uses: flow_events
WITH flows AS (
    SELECT
        pipeline_name AS job_name, flow_name,
        max(happened_at) FILTER (status = 'COMPLETED') AS last_completed_at,
        max(happened_at) FILTER (status = 'FAILED') AS last_failed_at
    FROM flow_events
    WHERE is_progress AND flow_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    date_diff('second', last_completed_at, max(last_completed_at) OVER (PARTITION BY job_name))
        AS seconds_behind,
    last_failed_at IS NOT NULL AND last_failed_at >= coalesce(last_completed_at, '-infinity')
        AS is_failing
FROM flows
