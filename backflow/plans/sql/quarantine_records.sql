-- uses: quarantine_union
SELECT * FROM quarantine_union WHERE fuente_origen = 'transactions'
