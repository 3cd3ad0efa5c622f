SELECT
    origin.flow_name,
    rtrim(split_part(error, chr(10), 1), chr(13) || ' ') AS cause,
    count(*) AS incidents,
    count(DISTINCT origin.update_id) AS runs,
    make_timestamp(epoch_us(min("timestamp"))) AS first_seen,
    make_timestamp(epoch_us(max("timestamp"))) AS last_seen
FROM flow_event_log
WHERE error IS NOT NULL
GROUP BY ALL
