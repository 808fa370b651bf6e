WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), people AS (SELECT id AS salesperson_id, name AS salesperson, CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS salesperson_region FROM salespersons),
g AS (SELECT p.salesperson, coalesce(sum(b.revenue), 0)::DECIMAL(22,2) AS total_revenue, count(*) AS total_orders
      FROM base b LEFT JOIN people p USING (salesperson_id) WHERE done AND year(order_date) = 2024 GROUP BY ALL)
SELECT salesperson, total_revenue, total_orders, CASE WHEN total_orders = 0 THEN 0 ELSE total_revenue::DOUBLE / total_orders END AS avg_order_value FROM g
