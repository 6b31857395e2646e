-- Rejected raw log lines and the files holding them, per first failing rule.
WITH split AS (
    SELECT file_name, value, string_split(value, '_') AS f FROM action_lines
), reasons AS (
    SELECT file_name, CASE WHEN value = '' THEN 'empty'
        WHEN len(f) <> 13 THEN 'field_count'
        WHEN NOT ((regexp_full_match(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)) THEN 'bad_integer' END AS reason
    FROM split
)
SELECT reason, CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT file_name) AS BIGINT) AS file_count
FROM reasons WHERE reason IS NOT NULL GROUP BY reason
