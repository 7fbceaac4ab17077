-- An expression: the number of the label in invoice_number.
try_cast(regexp_extract(invoice_number, '^(?:INV)?([0-9]+)\z', 1) AS BIGINT)
