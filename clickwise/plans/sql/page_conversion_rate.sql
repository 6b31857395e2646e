-- Path 1..7 single-hop rates over the valid lines of the raw log.
WITH split AS (
    SELECT line_id, string_split(value, '_') AS f FROM action_lines
), typed AS (
    SELECT line_id, f[3] AS session_id, f[5] AS action_time,
        TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS page_id
    FROM split
    WHERE len(f) = 13
      AND regexp_full_match(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
      AND regexp_full_match(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
      AND regexp_full_match(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
      AND regexp_full_match(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
      AND regexp_full_match(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+')
      AND TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trim(f[8], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trim(f[13], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NOT NULL
), ordered AS (
    SELECT *, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, line_id) AS next_page
    FROM typed
), hops AS (
    SELECT page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
    FROM ordered JOIN (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS p(from_page, to_page)
        ON p.from_page = ordered.page_id AND p.to_page = ordered.next_page
    GROUP BY 1, 2
), views AS (
    SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM typed GROUP BY page_id
)
SELECT h.from_page, h.to_page, h.hop_count, v.page_views, h.hop_count / v.page_views AS conversion_rate
FROM hops h JOIN views v ON v.page_id = h.from_page
