WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), sel AS (SELECT unnest(['North', 'South', 'East', 'West', 'Central']) AS region),
n AS (SELECT * FROM base WHERE done AND month = DATE '2024-11-01')
SELECT sel.region, coalesce(sum(n.revenue), 0)::DECIMAL(22,2) AS revenue, 1500000.00::DECIMAL(22,2) AS target,
       coalesce(sum(n.revenue), 0)::DOUBLE / 1500000.0 AS attainment FROM sel LEFT JOIN n ON n.cregion = sel.region GROUP BY sel.region
