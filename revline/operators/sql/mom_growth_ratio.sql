WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), rm AS (SELECT month, cregion AS region, sum(revenue)::DECIMAL(22,2) AS revenue FROM base WHERE done GROUP BY ALL), m AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
g AS (SELECT r.region, m.month FROM (SELECT DISTINCT region FROM rm) r, m)
SELECT strftime(g.month, '%Y-%m') AS year_month, g.region, CASE WHEN p.revenue <> 0 THEN (coalesce(a.revenue, 0) - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS mom_growth FROM g
LEFT JOIN rm a ON a.region IS NOT DISTINCT FROM g.region AND a.month = g.month
LEFT JOIN rm p ON p.region IS NOT DISTINCT FROM g.region AND p.month = (g.month - INTERVAL 1 MONTH)::DATE
