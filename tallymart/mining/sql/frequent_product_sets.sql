WITH RECURSIVE members AS $basket_members, grown AS (
    SELECT basket, [product_code] AS products FROM members
    UNION ALL
    SELECT basket, list_append(products, product_code) AS longer
    FROM grown JOIN members USING (basket)
    WHERE product_code > products[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= 10
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count
FROM grown
WHERE len(products) > 1
GROUP BY ALL
