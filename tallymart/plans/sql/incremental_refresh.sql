WITH staged AS $stream_star_schema SELECT * FROM $warehouse_rows
