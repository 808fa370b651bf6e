WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), prods AS (SELECT id AS product_id, product_name, CASE lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'software' THEN 'Software' WHEN 'hardware' THEN 'Hardware' WHEN 'services' THEN 'Services' WHEN 'accessories' THEN 'Accessories' END AS category FROM products), cm AS (SELECT b.month, d.category, sum(b.revenue)::DECIMAL(22,2) AS revenue FROM base b LEFT JOIN prods d USING (product_id) WHERE done GROUP BY ALL), m AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT c.category, m.month FROM (SELECT DISTINCT category FROM cm) c, m)
SELECT strftime(g.month, '%Y-%m') AS year_month, g.category, a.revenue, p.revenue AS revenue_prior_year FROM g
LEFT JOIN cm a ON a.category IS NOT DISTINCT FROM g.category AND a.month = g.month
LEFT JOIN cm p ON p.category IS NOT DISTINCT FROM g.category AND p.month = (g.month - INTERVAL 12 MONTH)::DATE
