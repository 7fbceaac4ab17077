-- The seven tables of all log lines; a null key forms a group like any other.
WITH lines AS (SELECT *, line_seq AS written FROM $numbered_log) SELECT * FROM $star_rows
