-- The choice of stores must not change the result.
SELECT * FROM $orders_to_warehouse
