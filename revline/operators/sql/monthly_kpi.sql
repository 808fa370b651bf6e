WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), known AS (SELECT * FROM base WHERE salesperson_id IN (SELECT id FROM salespersons) AND product_id IN (SELECT id FROM products)), mon AS (SELECT month, sum(revenue)::DECIMAL(22,2) AS rev, count(*) AS n, (CASE WHEN ((count(revenue)) * 100)::HUGEINT <> 0 THEN ((CASE WHEN (((sum(revenue)) * 100)::HUGEINT < 0) <> (((count(revenue)) * 100)::HUGEINT < 0) THEN -((2 * abs(((sum(revenue)) * 100)::HUGEINT) * 100 + abs(((count(revenue)) * 100)::HUGEINT)) // (2 * abs(((count(revenue)) * 100)::HUGEINT))) ELSE ((2 * abs(((sum(revenue)) * 100)::HUGEINT) * 100 + abs(((count(revenue)) * 100)::HUGEINT)) // (2 * abs(((count(revenue)) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(16,2) END) AS av
  FROM known WHERE done GROUP BY month),
w AS (SELECT *, sum(rev) OVER (PARTITION BY year(month) ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
             lag(rev) OVER (ORDER BY month) AS prev FROM mon)
SELECT strftime(month, '%Y-%m') AS year_month, strftime(month, '%b %Y') AS month_label, rev AS monthly_revenue, n AS orders,
       av AS avg_order_value, ytd::DECIMAL(22,2) AS ytd_revenue, (CASE WHEN ((prev) * 100)::HUGEINT <> 0 THEN ((CASE WHEN ((((rev) - (prev)) * 100)::HUGEINT < 0) <> (((prev) * 100)::HUGEINT < 0) THEN -((2 * abs((((rev) - (prev)) * 100)::HUGEINT) * 10000 + abs(((prev) * 100)::HUGEINT)) // (2 * abs(((prev) * 100)::HUGEINT))) ELSE ((2 * abs((((rev) - (prev)) * 100)::HUGEINT) * 10000 + abs(((prev) * 100)::HUGEINT)) // (2 * abs(((prev) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) END) AS mom_growth_pct FROM w
