WITH base AS (
  SELECT s.*, round(quantity * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12,2) AS revenue, coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'completed', false) AS done,
         date_trunc('month', order_date)::DATE AS month,
         CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS cregion
  FROM sales_orders s
), known AS (SELECT * FROM base), mon AS (SELECT month, sum(revenue)::DECIMAL(22,2) AS rev, count(*) AS n, (CASE WHEN ((count(revenue)) * 100)::HUGEINT <> 0 THEN ((CASE WHEN (((sum(revenue)) * 100)::HUGEINT < 0) <> (((count(revenue)) * 100)::HUGEINT < 0) THEN -((2 * abs(((sum(revenue)) * 100)::HUGEINT) * 100 + abs(((count(revenue)) * 100)::HUGEINT)) // (2 * abs(((count(revenue)) * 100)::HUGEINT))) ELSE ((2 * abs(((sum(revenue)) * 100)::HUGEINT) * 100 + abs(((count(revenue)) * 100)::HUGEINT)) // (2 * abs(((count(revenue)) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(16,2) END) AS av
  FROM known WHERE done GROUP BY month), m AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT strftime(m.month, '%Y-%m') AS report_month, a.rev AS total_revenue, p.rev AS prev_month_revenue,
       CASE WHEN p.rev > 0 THEN (CASE WHEN ((p.rev) * 100)::HUGEINT <> 0 THEN ((CASE WHEN ((((a.rev) - (p.rev)) * 100)::HUGEINT < 0) <> (((p.rev) * 100)::HUGEINT < 0) THEN -((2 * abs((((a.rev) - (p.rev)) * 100)::HUGEINT) * 10000 + abs(((p.rev) * 100)::HUGEINT)) // (2 * abs(((p.rev) * 100)::HUGEINT))) ELSE ((2 * abs((((a.rev) - (p.rev)) * 100)::HUGEINT) * 10000 + abs(((p.rev) * 100)::HUGEINT)) // (2 * abs(((p.rev) * 100)::HUGEINT))) END)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) END) END AS mom_growth_pct
FROM m LEFT JOIN mon a ON a.month = m.month LEFT JOIN mon p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
