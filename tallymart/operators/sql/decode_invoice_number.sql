SELECT line_seq, label, invoice_number FROM $numbered_log
