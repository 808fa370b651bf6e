SELECT 'sales_orders' AS table_name, id AS row_id, 'salesperson_id' AS column_name, 'not_null' AS rule FROM sales_orders WHERE salesperson_id IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'product_id' AS column_name, 'not_null' AS rule FROM sales_orders WHERE product_id IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'quantity' AS column_name, 'not_null' AS rule FROM sales_orders WHERE quantity IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'unit_price' AS column_name, 'not_null' AS rule FROM sales_orders WHERE unit_price IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'order_date' AS column_name, 'not_null' AS rule FROM sales_orders WHERE order_date IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'region' AS column_name, 'not_null' AS rule FROM sales_orders WHERE region IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'order_id' AS column_name, 'length' AS rule FROM sales_orders WHERE length(order_id) > 20
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'region' AS column_name, 'enum' AS rule FROM sales_orders WHERE CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'status' AS column_name, 'enum' AS rule FROM sales_orders WHERE status IS NOT NULL AND CASE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' WHEN 'cancelled' THEN 'Cancelled' END IS NULL
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'order_id' AS column_name, 'unique' AS rule FROM sales_orders WHERE order_id IN (SELECT order_id FROM sales_orders GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'salesperson_id' AS column_name, 'foreign_key' AS rule FROM sales_orders WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT id FROM salespersons)
UNION ALL SELECT 'sales_orders' AS table_name, id AS row_id, 'product_id' AS column_name, 'foreign_key' AS rule FROM sales_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'email' AS column_name, 'not_null' AS rule FROM salespersons WHERE email IS NULL
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'region' AS column_name, 'not_null' AS rule FROM salespersons WHERE region IS NULL
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'hire_date' AS column_name, 'not_null' AS rule FROM salespersons WHERE hire_date IS NULL
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'name' AS column_name, 'length' AS rule FROM salespersons WHERE length(name) > 100
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'email' AS column_name, 'length' AS rule FROM salespersons WHERE length(email) > 150
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'region' AS column_name, 'enum' AS rule FROM salespersons WHERE region IS NOT NULL AND CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END IS NULL
UNION ALL SELECT 'salespersons' AS table_name, id AS row_id, 'email' AS column_name, 'unique' AS rule FROM salespersons WHERE lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN (SELECT lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) FROM salespersons WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'category' AS column_name, 'not_null' AS rule FROM products WHERE category IS NULL
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'unit_price' AS column_name, 'not_null' AS rule FROM products WHERE unit_price IS NULL
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'product_name' AS column_name, 'length' AS rule FROM products WHERE length(product_name) > 150
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'category' AS column_name, 'enum' AS rule FROM products WHERE category IS NOT NULL AND CASE lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'software' THEN 'Software' WHEN 'hardware' THEN 'Hardware' WHEN 'services' THEN 'Services' WHEN 'accessories' THEN 'Accessories' END IS NULL
