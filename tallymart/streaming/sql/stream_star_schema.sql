WITH lines AS $accepted_messages SELECT * FROM $star_rows
