WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), prods AS (SELECT id AS product_id, product_name, CASE lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'software' THEN 'Software' WHEN 'hardware' THEN 'Hardware' WHEN 'services' THEN 'Services' WHEN 'accessories' THEN 'Accessories' END AS category FROM products),
g AS (SELECT b.cregion AS region, coalesce(sum(b.revenue), 0)::DECIMAL(22,2) AS revenue, count(*) AS orders
      FROM base b JOIN prods d USING (product_id) WHERE done AND d.category = 'Software' GROUP BY ALL)
SELECT *, coalesce(CASE WHEN sum(revenue) OVER () <> 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END, 0) AS share FROM g
