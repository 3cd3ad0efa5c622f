-- uses: user_states
WITH carried AS (
    SELECT * REPLACE (
        (SELECT min(extract_date) FROM user_extracts WHERE extract_date > state.extract_date)
            AS extract_date
    )
    FROM user_states AS state
), came AS (
    SELECT * FROM user_states EXCEPT SELECT * FROM carried
), went AS (
    SELECT * FROM carried WHERE extract_date IS NOT NULL EXCEPT SELECT * FROM user_states
)
SELECT came.*, if(went.user_id IS NULL, 'insert', 'update_postimage') AS change_type
FROM came LEFT JOIN went USING (extract_date, user_id)
UNION ALL
SELECT went.*, if(came.user_id IS NULL, 'delete', 'update_preimage')
FROM went LEFT JOIN came USING (extract_date, user_id)
