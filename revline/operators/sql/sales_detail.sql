WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), people AS (SELECT id AS salesperson_id, name AS salesperson, CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS salesperson_region FROM salespersons), prods AS (SELECT id AS product_id, product_name, CASE lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'software' THEN 'Software' WHEN 'hardware' THEN 'Hardware' WHEN 'services' THEN 'Services' WHEN 'accessories' THEN 'Accessories' END AS category FROM products)
SELECT b.id, b.order_id, p.salesperson, p.salesperson_region, d.product_name, d.category, b.quantity, b.unit_price,
       b.discount_pct, b.revenue, b.order_date, b.cregion AS region, CASE lower(trim(b.status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' WHEN 'cancelled' THEN 'Cancelled' END AS status,
       year(b.order_date)::INT AS order_year, month(b.order_date)::INT AS order_month, strftime(b.order_date, '%Y-%m') AS year_month,
       strftime(b.order_date, '%b %Y') AS month_label
FROM base b JOIN people p USING (salesperson_id) JOIN prods d USING (product_id)
