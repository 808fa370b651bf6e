WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), people AS (SELECT id AS salesperson_id, name AS salesperson, CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS salesperson_region FROM salespersons), prods AS (SELECT id AS product_id, product_name, CASE lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'software' THEN 'Software' WHEN 'hardware' THEN 'Hardware' WHEN 'services' THEN 'Services' WHEN 'accessories' THEN 'Accessories' END AS category FROM products),
k AS (SELECT b.*, p.salesperson, d.product_name, d.category FROM base b JOIN people p USING (salesperson_id) JOIN prods d USING (product_id)
      WHERE done AND order_date >= DATE '2024-12-01' AND order_date < DATE '2025-01-01'),
q AS (SELECT quantile_cont(revenue::DOUBLE, 0.9) AS p90 FROM k WHERE revenue IS NOT NULL)
SELECT id, order_id, salesperson, product_name, category, cregion AS region, revenue, order_date,
       sum(revenue) OVER (ORDER BY order_date, order_id, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(22,2) AS running_total,
       rank() OVER (ORDER BY revenue DESC NULLS LAST)::INT AS order_rank,
       coalesce(revenue::DOUBLE > (SELECT p90 FROM q), false) AS is_top_decile
FROM k
