WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), known AS (SELECT * FROM base WHERE salesperson_id IN (SELECT id FROM salespersons) AND product_id IN (SELECT id FROM products)), c AS (SELECT * FROM known WHERE done)
SELECT sum(CASE WHEN year(order_date) = 2024 THEN revenue END)::DECIMAL(22,2) AS current_year_revenue,
       sum(CASE WHEN year(order_date) = 2023 THEN revenue END)::DECIMAL(22,2) AS last_year_revenue,
       count(CASE WHEN year(order_date) = 2024 THEN 1 END) AS current_year_orders,
       (CASE WHEN ((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT <> 0 THEN ((CASE WHEN (((sum(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT < 0) <> (((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT < 0) THEN -((2 * abs(((sum(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT) * 100 + abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT)) // (2 * abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT))) ELSE ((2 * abs(((sum(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT) * 100 + abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT)) // (2 * abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(16,2) END) AS current_aov
FROM c
