-- uses: curated_merchants
SELECT * EXCLUDE (_ingestion_date) FROM curated_merchants
