WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), known AS (SELECT * FROM base WHERE salesperson_id IN (SELECT id FROM salespersons) AND product_id IN (SELECT id FROM products)),
g AS (SELECT cregion AS region, sum(revenue)::DECIMAL(22,2) AS total_revenue, count(*) AS total_orders, (CASE WHEN ((count(revenue)) * 100)::HUGEINT <> 0 THEN ((CASE WHEN (((sum(revenue)) * 100)::HUGEINT < 0) <> (((count(revenue)) * 100)::HUGEINT < 0) THEN -((2 * abs(((sum(revenue)) * 100)::HUGEINT) * 100 + abs(((count(revenue)) * 100)::HUGEINT)) // (2 * abs(((count(revenue)) * 100)::HUGEINT))) ELSE ((2 * abs(((sum(revenue)) * 100)::HUGEINT) * 100 + abs(((count(revenue)) * 100)::HUGEINT)) // (2 * abs(((count(revenue)) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(16,2) END) AS avg_order_value FROM known WHERE done AND year(order_date) = 2024 GROUP BY ALL)
SELECT region, total_revenue, total_orders, avg_order_value, rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS region_rank,
       (CASE WHEN ((sum(total_revenue) OVER ()) * 100)::HUGEINT <> 0 THEN ((CASE WHEN (((total_revenue) * 100)::HUGEINT < 0) <> (((sum(total_revenue) OVER ()) * 100)::HUGEINT < 0) THEN -((2 * abs(((total_revenue) * 100)::HUGEINT) * 10000 + abs(((sum(total_revenue) OVER ()) * 100)::HUGEINT)) // (2 * abs(((sum(total_revenue) OVER ()) * 100)::HUGEINT))) ELSE ((2 * abs(((total_revenue) * 100)::HUGEINT) * 10000 + abs(((sum(total_revenue) OVER ()) * 100)::HUGEINT)) // (2 * abs(((sum(total_revenue) OVER ()) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) END) AS share_pct FROM g
