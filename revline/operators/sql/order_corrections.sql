WITH copies AS (
  SELECT order_id, 0 AS source, id AS n, salesperson_id AS salesperson_id, product_id AS product_id, quantity AS quantity, unit_price AS unit_price, discount_pct AS discount_pct, order_date AS order_date, lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS region, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status FROM sales_orders WHERE order_id IN (SELECT order_id FROM order_intake)
  UNION ALL
  SELECT order_id, 1, seq, salesperson_id AS salesperson_id, product_id AS product_id, quantity AS quantity, unit_price AS unit_price, discount_pct AS discount_pct, order_date AS order_date, lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS region, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status FROM order_intake WHERE order_id IS NOT NULL
), kept AS (SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source, n) = 1),
latest AS (SELECT * FROM copies WHERE source = 1 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC) = 1),
compared AS (
  SELECT order_id, k.source = 0 AS already_stored, l.n AS last_seq, concat_ws(',', CASE WHEN k.salesperson_id IS DISTINCT FROM l.salesperson_id THEN 'salesperson_id' END,
         CASE WHEN k.product_id IS DISTINCT FROM l.product_id THEN 'product_id' END,
         CASE WHEN k.quantity IS DISTINCT FROM l.quantity THEN 'quantity' END,
         CASE WHEN k.unit_price IS DISTINCT FROM l.unit_price THEN 'unit_price' END,
         CASE WHEN k.discount_pct IS DISTINCT FROM l.discount_pct THEN 'discount_pct' END,
         CASE WHEN k.order_date IS DISTINCT FROM l.order_date THEN 'order_date' END,
         CASE WHEN k.region IS DISTINCT FROM l.region THEN 'region' END,
         CASE WHEN k.status IS DISTINCT FROM l.status THEN 'status' END) AS changed_columns,
         round(k.quantity * k.unit_price * (100 - k.discount_pct) * 0.01, 2)::DECIMAL(12,2) AS kept_revenue,
         round(l.quantity * l.unit_price * (100 - l.discount_pct) * 0.01, 2)::DECIMAL(12,2) AS last_revenue
  FROM kept k JOIN latest l USING (order_id))
SELECT *, (last_revenue - kept_revenue)::DECIMAL(13,2) AS revenue_change FROM compared WHERE changed_columns <> ''
