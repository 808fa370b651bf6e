WITH s AS (
  SELECT date_trunc('month', order_date) AS mon, lower(trim(o.region, E' \t\n\r\f\x0b')) AS r,
    round(quantity * o.unit_price * (100 - discount_pct) * 0.01, 2) AS rev
  FROM sales_orders o JOIN products p ON p.id = o.product_id
  WHERE lower(trim(status, E' \t\n\r\f\x0b')) = 'completed'
    AND lower(trim(category, E' \t\n\r\f\x0b')) IN ('software', 'hardware')),
grid AS (
  SELECT q.q, region, make_date(2024, 3 * q.q - 2, 1) AS a, make_date(2024, 3 * q.q - 2, 1) + INTERVAL 3 MONTH AS b
  FROM range(1, 5) q(q), (VALUES ('North'), ('South'), ('West')) v(region)),
sums AS (
  SELECT q, region,
    (SELECT sum(rev) FROM s WHERE r = lower(region) AND mon >= a AND mon < b) AS cur,
    (SELECT count(*) FROM s WHERE r = lower(region) AND mon >= a AND mon < b) AS n,
    (SELECT sum(rev) FROM s WHERE r = lower(region) AND mon >= a - INTERVAL 1 YEAR AND mon < b - INTERVAL 1 YEAR) AS py,
    (SELECT sum(rev) FROM s WHERE r = lower(region) AND mon >= a - INTERVAL 1 MONTH AND mon < b - INTERVAL 1 MONTH) AS pm,
    (SELECT sum(rev) FROM s WHERE r = lower(region) AND mon >= DATE '2024-01-01' AND mon < b) AS ytd,
    (SELECT sum(rev) FROM s WHERE mon >= a AND mon < b) AS everyone
  FROM grid)
SELECT '2024-Q' || q AS year_quarter, region, CAST(cur AS DECIMAL(22, 2)) AS total_revenue, n AS total_orders,
  coalesce(CAST(cur AS DOUBLE) / nullif(n, 0), 0) AS avg_order_value, CAST(py AS DECIMAL(22, 2)) AS revenue_prior_year,
  CAST(coalesce(cur, 0) - py AS DOUBLE) / nullif(py, 0) AS yoy_growth, CAST(pm AS DECIMAL(22, 2)) AS revenue_prior_month,
  CAST(coalesce(cur, 0) - pm AS DOUBLE) / nullif(pm, 0) AS mom_growth, CAST(ytd AS DECIMAL(22, 2)) AS revenue_ytd,
  coalesce(CAST(cur AS DOUBLE) / nullif(everyone, 0), 0) AS region_share
FROM sums
