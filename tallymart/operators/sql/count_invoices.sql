SELECT count(DISTINCT label) AS invoice_count,
       count(DISTINCT invoice_number) AS number_count,
       coalesce(max(invoice_number), 0) AS greatest_number,
       printf('INV%05d', greatest_number::HUGEINT + 1) AS next_label
FROM $numbered_log
