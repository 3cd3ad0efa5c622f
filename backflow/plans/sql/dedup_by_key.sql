-- uses: transaction_copies
SELECT raw.* EXCLUDE (_ingestion_date, source_file, _source_system), _ingestion_date
FROM transaction_copies
WHERE copy_number = 1
