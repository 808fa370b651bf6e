WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), c AS (SELECT * FROM base WHERE done)
SELECT coalesce(sum(CASE WHEN year(order_date) = 2024 THEN coalesce(revenue, 0) ELSE 0 END), 0)::DECIMAL(22,2) AS revenue_2024,
       count(CASE WHEN year(order_date) = 2024 THEN 1 END) AS orders_2024,
       (CASE WHEN ((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT <> 0 THEN ((CASE WHEN (((sum(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT < 0) <> (((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT < 0) THEN -((2 * abs(((sum(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT) * 1000000 + abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT)) // (2 * abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT))) ELSE ((2 * abs(((sum(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT) * 1000000 + abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT)) // (2 * abs(((count(CASE WHEN year(order_date) = 2024 THEN revenue END)) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.000001)::DECIMAL(16,6) END) AS aov_2024,
       coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)::DECIMAL(22,2) AS revenue_2023,
       count(CASE WHEN year(order_date) = 2023 THEN 1 END) AS orders_2023,
       (CASE WHEN ((coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)) * 100)::HUGEINT <> 0 THEN ((CASE WHEN ((((coalesce(sum(CASE WHEN year(order_date) = 2024 THEN coalesce(revenue, 0) ELSE 0 END), 0)) - (coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0))) * 100)::HUGEINT < 0) <> (((coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)) * 100)::HUGEINT < 0) THEN -((2 * abs((((coalesce(sum(CASE WHEN year(order_date) = 2024 THEN coalesce(revenue, 0) ELSE 0 END), 0)) - (coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0))) * 100)::HUGEINT) * 10000 + abs(((coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)) * 100)::HUGEINT)) // (2 * abs(((coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)) * 100)::HUGEINT))) ELSE ((2 * abs((((coalesce(sum(CASE WHEN year(order_date) = 2024 THEN coalesce(revenue, 0) ELSE 0 END), 0)) - (coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0))) * 100)::HUGEINT) * 10000 + abs(((coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)) * 100)::HUGEINT)) // (2 * abs(((coalesce(sum(CASE WHEN year(order_date) = 2023 THEN coalesce(revenue, 0) ELSE 0 END), 0)) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) END) AS yoy_growth_pct
FROM c
