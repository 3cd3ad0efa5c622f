-- Leaves out the processing time and the original record, which holds that time too.
-- uses: judged_records
SELECT source_name AS fuente_origen, failed_rules AS motivo_rechazo, record_key, source_file
FROM judged_records
WHERE failed_rules <> ''
