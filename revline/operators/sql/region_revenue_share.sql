WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), y AS (SELECT * FROM base WHERE done AND year(order_date) = 2024),
tot AS (SELECT coalesce(sum(coalesce(revenue, 0)), 0) AS t FROM y),
sel AS (SELECT unnest(['North', 'South']) AS region)
SELECT sel.region, coalesce(sum(y.revenue), 0)::DECIMAL(22,2) AS revenue,
       coalesce(CASE WHEN (SELECT t FROM tot) <> 0 THEN coalesce(sum(y.revenue), 0)::DOUBLE / (SELECT t FROM tot)::DOUBLE END, 0) AS share
FROM sel LEFT JOIN y ON y.cregion = sel.region GROUP BY sel.region
