WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reach
    FROM (SELECT DISTINCT order_id, product_id FROM clean_order_items))
SELECT *, baskets_both / baskets_a AS confidence_a_to_b,
    baskets_both / baskets_b AS confidence_b_to_a,
    baskets_both * (SELECT count(DISTINCT order_id) FROM members) / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
        a.reach AS baskets_a, b.reach AS baskets_b
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL)
WHERE baskets_both >= 3
