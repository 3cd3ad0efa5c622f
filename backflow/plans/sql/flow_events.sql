-- Every event with what its details hold.
WITH readable AS (
    SELECT *, if(json_valid(details), details, NULL)::JSON AS document FROM flow_event_log
), extracted AS (
    SELECT
        *,
        document ->> '$.flow_progress.metrics.num_output_rows' AS written_text,
        document ->> '$.flow_progress.data_quality.dropped_records' AS dropped_text
    FROM readable
)
SELECT
    id, origin.*, message, level,
    make_timestamp(epoch_us("timestamp")) AS happened_at,
    event_type = 'flow_progress' AS is_progress,
    document ->> '$.flow_progress.status' AS status,
    document ->> '$.update_progress.state' AS run_state,
    TRY_CAST(regexp_extract(written_text, '^-?[0-9]+$') AS BIGINT) AS written,
    TRY_CAST(regexp_extract(dropped_text, '^-?[0-9]+$') AS BIGINT) AS dropped
FROM extracted
