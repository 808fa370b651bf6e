WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), am AS (SELECT month, sum(revenue)::DECIMAL(22,2) AS revenue FROM base WHERE done GROUP BY ALL), m AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT strftime(m.month, '%Y-%m') AS year_month, a.revenue, p.revenue AS prev_revenue, CASE WHEN p.revenue <> 0 THEN (coalesce(a.revenue, 0) - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS mom_growth
FROM m LEFT JOIN am a ON a.month = m.month LEFT JOIN am p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
