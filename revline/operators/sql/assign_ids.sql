WITH n AS (SELECT DISTINCT order_id FROM order_intake WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL))
SELECT order_id, (SELECT max(id) FROM sales_orders) + row_number() OVER (ORDER BY order_id COLLATE "C") AS id FROM n
