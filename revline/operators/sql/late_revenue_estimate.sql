WITH s AS (
  SELECT date_trunc('month', order_date)::DATE AS month,
         round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue,
         greatest(coalesce(date_diff('month', date_trunc('month', order_date), date_trunc('month', created_at)), 0), 0) AS delay,
         created_at IS NULL OR created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS known
  FROM sales_orders
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed' AND order_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
aged AS (SELECT *, date_diff('month', month, DATE '2024-12-01') AS age FROM s),
factor AS (
  SELECT k, coalesce(sum(revenue) FILTER (delay <= k + 1)::DOUBLE / nullif(sum(revenue) FILTER (delay <= k), 0)::DOUBLE, 1) AS f
  FROM aged JOIN (SELECT unnest(range(23)) AS k) ON k < age WHERE known GROUP BY k),
total AS (SELECT month, sum(revenue) FILTER (known) AS known, sum(revenue) AS final FROM s GROUP BY month)
SELECT strftime(m.month, '%Y-%m') AS report_month, coalesce(known, 0)::DECIMAL(22,2) AS known_revenue,
       coalesce(known, 0)::DOUBLE * coalesce((SELECT product(f) FROM factor WHERE k >= date_diff('month', m.month, DATE '2024-12-01')), 1) AS expected_revenue,
       coalesce(final, 0)::DECIMAL(22,2) AS final_revenue
FROM months m LEFT JOIN total t USING (month)
