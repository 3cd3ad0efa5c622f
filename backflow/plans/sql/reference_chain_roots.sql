-- Walks down from the roots; whatever is never reached leads into a loop.
-- uses: curated_transactions
WITH RECURSIVE links AS (
    SELECT transaction_id, reference_id AS parent
    FROM curated_transactions
    WHERE reference_id <> 'SIN_REFERENCIA'
        AND reference_id IN (SELECT transaction_id FROM curated_transactions)
), reached AS (
    SELECT transaction_id, transaction_id AS root_id, transaction_type AS root_type, 0 AS depth
    FROM curated_transactions ANTI JOIN links USING (transaction_id)
    UNION ALL
    SELECT links.transaction_id, root_id, root_type, depth + 1
    FROM reached JOIN links ON links.parent = reached.transaction_id
)
SELECT transaction_id, root_id, root_type, depth, root_id IS NULL AS in_cycle
FROM links LEFT JOIN reached USING (transaction_id)
