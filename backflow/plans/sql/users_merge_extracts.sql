-- uses: user_states, users_change_feed
WITH inserts AS (
    SELECT user_id, max(extract_date) AS inserted_on
    FROM users_change_feed
    WHERE change_type = 'insert'
    GROUP BY user_id
)
SELECT
    state.* EXCLUDE (extract_date),
    inserted_on,
    coalesce(max(later.extract_date), any_value(inserted_on)) AS changed_on,
    count(later.extract_date) AS updates
FROM user_states AS state
JOIN inserts ON inserts.user_id = state.user_id
LEFT JOIN users_change_feed AS later
    ON later.user_id = state.user_id AND later.change_type = 'update_postimage'
    AND later.extract_date > inserted_on
WHERE state.extract_date = (SELECT max(extract_date) FROM user_extracts)
GROUP BY ALL
