SELECT * FROM sales_orders WHERE coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AND order_date >= DATE '2024-11-01' AND order_date < DATE '2024-12-01'
