SELECT * FROM sales_orders
