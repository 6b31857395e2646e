-- Every raw log line.
SELECT line_id, file_name, value FROM action_lines
