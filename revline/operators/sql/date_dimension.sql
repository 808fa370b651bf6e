WITH span AS (SELECT date_trunc('year', min(order_date))::DATE AS lo, (date_trunc('year', max(order_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY)::DATE AS hi FROM sales_orders),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month, strftime(date, '%Y-%m') AS year_month FROM days
