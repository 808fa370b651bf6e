WITH sold AS (
  SELECT salesperson_id, date_trunc('month', order_date)::DATE AS month,
         coalesce(sum(round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)), 0) AS revenue
  FROM sales_orders
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed'
    AND order_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' AND salesperson_id IS NOT NULL
  GROUP BY ALL
), calendar AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
grid AS (SELECT p.salesperson_id, month, coalesce(revenue, 0) AS revenue, revenue IS NOT NULL AS sold_any
         FROM (SELECT DISTINCT salesperson_id FROM sold) p CROSS JOIN calendar LEFT JOIN sold USING (salesperson_id, month)),
steps AS (SELECT *, revenue - lag(revenue) OVER (PARTITION BY salesperson_id ORDER BY month) AS gain FROM grid),
rising AS (SELECT *, date_diff('month', DATE '2023-01-01', month) - row_number() OVER (PARTITION BY salesperson_id ORDER BY month) AS run
           FROM steps WHERE gain > 0 AND sold_any),
runs AS (SELECT salesperson_id, count(*) AS months, min(month) AS since, max(month) AS until, sum(gain) AS gain FROM rising GROUP BY salesperson_id, run),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY salesperson_id ORDER BY months DESC, until DESC) = 1)
SELECT p.salesperson_id, coalesce(b.months, 0) AS longest_streak, strftime(b.since, '%Y-%m') AS first_month, strftime(b.until, '%Y-%m') AS last_month,
       coalesce(b.gain, 0)::DECIMAL(22,2) AS revenue_gain, coalesce(c.months, 0) AS current_streak
FROM (SELECT DISTINCT salesperson_id FROM sold) p LEFT JOIN best b USING (salesperson_id)
LEFT JOIN runs c ON c.salesperson_id = p.salesperson_id AND c.until = DATE '2024-12-01'
