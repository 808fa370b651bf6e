WITH hired AS (
  SELECT id, hire_date, year(hire_date) || '-Q' || quarter(hire_date) AS hire_quarter,
         date_diff('month', date_trunc('month', hire_date), DATE '2024-12-01') AS reached
  FROM salespersons WHERE hire_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), grid AS (SELECT hire_quarter, k::INT AS months_since_hire, count(*) AS members
            FROM hired JOIN (SELECT unnest(range(24)) AS k) ON k <= reached GROUP BY ALL),
sold AS (
  SELECT hire_quarter, date_diff('month', date_trunc('month', hire_date), date_trunc('month', order_date)) AS months_since_hire,
         count(DISTINCT h.id) AS selling, sum(round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)) AS revenue
  FROM sales_orders s JOIN hired h ON h.id = s.salesperson_id
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed' AND order_date BETWEEN hire_date AND DATE '2024-12-31' GROUP BY ALL)
SELECT hire_quarter, months_since_hire, members, coalesce(selling, 0) AS selling_members, coalesce(revenue, 0)::DECIMAL(22,2) AS total_revenue,
       (sign(coalesce(revenue, 0)) * ((2 * abs(coalesce(revenue, 0)) * 100)::HUGEINT + members) // (2 * members) * 0.01)::DECIMAL(22,2) AS revenue_per_member
FROM grid LEFT JOIN sold USING (hire_quarter, months_since_hire)
