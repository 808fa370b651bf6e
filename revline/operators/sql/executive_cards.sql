WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), c AS (SELECT * FROM base WHERE done),
a AS (SELECT sum(CASE WHEN year(order_date) = 2024 THEN revenue END)::DECIMAL(22,2) AS total_revenue,
             sum(CASE WHEN year(order_date) = 2023 THEN revenue END)::DECIMAL(22,2) AS prior_year_revenue,
             count(CASE WHEN year(order_date) = 2024 THEN 1 END) AS total_orders FROM c)
SELECT total_revenue, prior_year_revenue, CASE WHEN prior_year_revenue <> 0 THEN (coalesce(total_revenue, 0) - prior_year_revenue)::DOUBLE / prior_year_revenue::DOUBLE END AS yoy_growth, total_orders FROM a
