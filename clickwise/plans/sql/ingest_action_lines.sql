-- Typed rows of every valid raw log line: 13 fields and five 64-bit integer fields.
WITH split AS (
    SELECT line_id, file_name, string_split(value, '_') AS f FROM action_lines
)
SELECT line_id, file_name, f[1] AS date, TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS user_id, f[3] AS session_id, TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS page_id,
    f[5] AS action_time, f[6] AS search_keyword, TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS click_category_id, TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS click_product_id,
    f[9] AS order_category_ids, f[10] AS order_product_ids, f[11] AS pay_category_ids, f[12] AS pay_product_ids,
    TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS city_id
FROM split
WHERE len(f) = 13 AND (regexp_full_match(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL) AND (regexp_full_match(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') AND TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL)
