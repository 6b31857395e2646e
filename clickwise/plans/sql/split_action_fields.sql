-- The 13 text fields of every raw log line that has exactly 13.
WITH split AS (
    SELECT line_id, string_split(value, '_') AS f FROM action_lines
)
SELECT line_id, f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4, f[6] AS f5, f[7] AS f6, f[8] AS f7, f[9] AS f8, f[10] AS f9, f[11] AS f10, f[12] AS f11, f[13] AS f12
FROM split WHERE len(f) = 13
