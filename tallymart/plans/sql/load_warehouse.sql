WITH staged AS $scan_staging SELECT * FROM $warehouse_rows
