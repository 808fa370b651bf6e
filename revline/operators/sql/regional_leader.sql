WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), people AS (SELECT id AS salesperson_id, name AS salesperson, CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS salesperson_region FROM salespersons),
g AS (SELECT cregion AS region, salesperson_id, sum(revenue)::DECIMAL(22,2) AS revenue FROM base WHERE done AND year(order_date) = 2024
      AND salesperson_id IN (SELECT id FROM salespersons) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST, salesperson_id) AS rn FROM g)
SELECT region, salesperson_id, p.salesperson, revenue, 1 AS rank_in_region FROM r JOIN people p USING (salesperson_id) WHERE rn = 1
