-- uses: flow_events
SELECT
    CASE
        WHEN regexp_matches(flow_name, '(?s)bronze.') THEN '1. Bronze'
        WHEN regexp_matches(flow_name, '(?s)silver.') THEN '2. Silver'
        WHEN regexp_matches(flow_name, '(?s)gold.') THEN '3. Gold'
    END AS capa,
    coalesce(sum(written), 0)::BIGINT AS registros_exitosos
FROM flow_events
WHERE is_progress AND capa IS NOT NULL
GROUP BY capa
