WITH periods AS (
  SELECT month, span::INT AS span FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month)
  CROSS JOIN (SELECT unnest([1, 3, 12]) AS span) WHERE month - to_months(span::INT - 1) >= DATE '2023-01-01'
), sold AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS sold_in, salesperson_id, product_id FROM sales_orders
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed')
SELECT strftime(month, '%Y-%m') AS report_month, span AS period_months, count(DISTINCT salesperson_id) AS active_salespersons,
       count(DISTINCT product_id) AS active_products
FROM periods LEFT JOIN sold ON sold_in <= month AND sold_in > month - to_months(span) GROUP BY ALL
