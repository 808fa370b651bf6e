SELECT id, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue FROM sales_orders
