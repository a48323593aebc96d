-- Grows each frequent set by one greater product, keeping the list of baskets that hold it.
WITH RECURSIVE size AS (
    SELECT count(DISTINCT order_id) AS baskets FROM basket_contents
), found AS (
    SELECT []::VARCHAR[] AS product_ids, list(DISTINCT order_id) AS holders FROM basket_contents
    UNION ALL
    SELECT list_append(product_ids, product_id), list(order_id)
    FROM (SELECT product_ids, unnest(holders) AS order_id FROM found)
    JOIN basket_contents USING (order_id)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    GROUP BY product_ids, product_id
    HAVING count(*) >= 3 AND count(*) * 500 >= (SELECT baskets FROM size)
)
SELECT
    product_ids, len(product_ids)::INTEGER AS set_size, len(holders) AS orders,
    len(holders) / (SELECT baskets FROM size) AS support
FROM found
WHERE len(product_ids) > 0
