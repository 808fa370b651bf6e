WITH done AS (
  SELECT id, product_id, order_date, unit_price FROM sales_orders
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed'
), day AS (SELECT product_id, order_date, arg_max(unit_price, id) AS price FROM done GROUP BY ALL),
joined AS (SELECT d.*, p.order_date AS last_sale_date, p.price AS last_price
           FROM done d ASOF LEFT JOIN day p ON d.product_id = p.product_id AND d.order_date > p.order_date)
SELECT id, product_id, order_date, unit_price, last_sale_date, last_price,
       CASE WHEN last_price > 0 THEN
         (sign(unit_price - last_price) * ((20000 * abs(unit_price - last_price) * 100)::HUGEINT + (last_price * 100)::HUGEINT)
            // (2 * last_price * 100)::HUGEINT)::DECIMAL(20,0) * 0.01 END::DECIMAL(18,2) AS price_change_pct
FROM joined
