WITH sources AS (
    SELECT
        source_name, source_path,
        lower(coalesce(file_format, 'csv')) = 'json' AS is_json,
        NOT is_json AND coalesce(header, true) AS has_header,
        is_json AND coalesce(multiline, false) AS is_document
    FROM source_manifest
    WHERE active
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY entry_no DESC) = 1
), files AS (
    SELECT
        *,
        [line FOR line IN string_split(ltrim(content, chr(65279)), chr(10))
            IF trim(line, ' ' || chr(13)) <> ''] AS lines
    FROM landing_files JOIN sources ON starts_with(file_path, source_path)
)
SELECT
    source_name, file_path,
    make_timestamp(epoch_us(file.landed_at)) AS landed_at,
    strlen(content) AS size_bytes,
    first(file_path) OVER alike AS original_path,
    make_timestamp(epoch_us(first(file.landed_at) OVER alike)) AS original_landed_at
FROM files AS file
WHERE len(lines) > has_header::INTEGER
    AND NOT (is_document AND regexp_replace(array_to_string(lines, ''), '\s', '', 'g') = '[]')
WINDOW alike AS (PARTITION BY source_name, content ORDER BY file.landed_at, file_path)
QUALIFY row_number() OVER alike > 1
