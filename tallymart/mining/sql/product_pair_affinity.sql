WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS baskets FROM $basket_members
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.basket = b.basket AND a.product_code < b.product_code
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING pair_baskets >= 3
