WITH s AS (
  SELECT *, lower(trim(region, E' \t\n\r\f\x0b')) AS r, lower(trim(status, E' \t\n\r\f\x0b')) AS st FROM sales_orders),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) AS n FROM s
  WHERE length(order_id) <= 20 AND r IN ('north', 'south', 'east', 'west', 'central')
    AND (status IS NULL OR st IN ('completed', 'pending', 'cancelled'))
    AND salesperson_id IN (SELECT id FROM salespersons) AND product_id IN (SELECT id FROM products))
SELECT id, order_id, salesperson_id, product_id, quantity, unit_price, discount_pct,
  CAST(round(quantity * unit_price * (100 - discount_pct) * 0.01, 2) AS DECIMAL(12, 2)) AS revenue, order_date,
  upper(r[1]) || r[2:] AS region, upper(st[1]) || st[2:] AS status, created_at
FROM valid WHERE n = 1
