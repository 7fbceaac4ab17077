-- Every sales message with its wire fields. A field counts only if it has its own JSON type.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS raw_text
    FROM topic_records
    WHERE topic = 'postgres.public.transactions'
), messages AS (
    SELECT *, coalesce(try(json_type(raw_text)) = 'OBJECT', false) AS is_object FROM texts
), fields AS (
    SELECT msg_partition, msg_offset, key,
           arg_max(type, id) AS type, arg_max_null(value ->> '$$', id) AS value
    FROM messages, json_each(CASE WHEN is_object THEN raw_text END)
    GROUP BY ALL
), by_type AS (
    SELECT msg_partition, msg_offset,
           map(list(key), list(if(type IN ('VARCHAR', 'BIGINT', 'UBIGINT'), value, NULL))) AS texts,
           map(list(key), list(if(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), value, NULL)))
               AS numbers,
           map(list(key), list(if(type IN ('BIGINT', 'UBIGINT'), value, NULL))) AS integers
    FROM fields
    GROUP BY ALL
)
SELECT messages.*,
       texts['order_number'] AS order_number,
       texts['customer_name'] AS customer_name,
       texts['crm'] AS crm,
       try_cast(numbers['credit_limit'] AS DECIMAL(18, 2)) AS credit_limit,
       texts['location'] AS location,
       texts['invoice_number'] AS invoice_number,
       try_cast(integers['order_date'] AS INTEGER) AS order_date,
       try_cast(integers['order_time'] AS BIGINT) AS order_time,
       texts['product_name'] AS product_name,
       texts['product_code'] AS product_code,
       try_cast(integers['quantity'] AS INTEGER) AS quantity,
       try_cast(numbers['weight'] AS DECIMAL(18, 3)) AS weight,
       try_cast(numbers['total_weight'] AS DECIMAL(18, 3)) AS total_weight,
       try_cast(numbers['price'] AS DECIMAL(18, 2)) AS price,
       try_cast(numbers['total_price'] AS DECIMAL(18, 2)) AS total_price
FROM messages LEFT JOIN by_type USING (msg_partition, msg_offset)
