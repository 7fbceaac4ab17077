WITH lines AS $accepted_log_lines SELECT * FROM $star_rows
