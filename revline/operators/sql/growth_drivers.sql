WITH sold AS (
  SELECT product_id, date_trunc('month', order_date)::DATE AS month, sum(quantity) AS q,
         sum(round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)) AS r
  FROM sales_orders
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed' AND discount_pct IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY ALL
), months AS (SELECT unnest(generate_series(DATE '2023-02-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
pair AS (
  SELECT m.month, p.product_id, coalesce(a.q, 0) AS q0, coalesce(a.r, 0) AS r0, coalesce(b.q, 0) AS q1, coalesce(b.r, 0) AS r1
  FROM months m CROSS JOIN (SELECT DISTINCT product_id FROM sold) p
  LEFT JOIN sold a ON a.product_id = p.product_id AND a.month = (m.month - INTERVAL 1 MONTH)::DATE
  LEFT JOIN sold b ON b.product_id = p.product_id AND b.month = m.month
), s AS (
  SELECT month, sum(r1 - r0) AS change,
         coalesce(sum(q0) FILTER (q0 > 0 AND q1 > 0), 0)::DOUBLE AS tq0, coalesce(sum(q1) FILTER (q0 > 0 AND q1 > 0), 0)::DOUBLE AS tq1,
         coalesce(sum(r0) FILTER (q0 > 0 AND q1 > 0), 0)::DOUBLE AS tr0, coalesce(sum(r1) FILTER (q0 > 0 AND q1 > 0), 0)::DOUBLE AS tr1,
         coalesce(sum(q1 * r0::DOUBLE / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS old,
         coalesce(sum(r1 - r0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0)::DOUBLE AS rest
  FROM pair GROUP BY month)
SELECT strftime(month, '%Y-%m') AS report_month, change::DECIMAL(22,2) AS revenue_change,
       CASE WHEN tq0 > 0 THEN tr0 * tq1 / tq0 - tr0 ELSE 0 END AS volume_effect, tr1 - old AS price_effect,
       CASE WHEN tq0 > 0 THEN old - tr0 * tq1 / tq0 ELSE 0 END AS mix_effect, rest AS range_effect
FROM s
