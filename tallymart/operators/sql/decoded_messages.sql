-- Every sales message with its invoice number, date and valid time.
SELECT * REPLACE (
    $label_number AS invoice_number,
    DATE '1970-01-01' + order_date AS order_date,
    if(order_time BETWEEN 0 AND 86399999999, order_time, NULL) AS order_time
)
FROM $parsed_messages
