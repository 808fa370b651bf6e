WITH u AS (SELECT DISTINCT CASE lower(trim(region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS r FROM salespersons
  WHERE lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = lower(trim(' MIRA.SOLVANG1042@corp.example', ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))))
SELECT s.* FROM sales_orders s WHERE CASE lower(trim(s.region, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South' WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END IN (SELECT r FROM u WHERE r IS NOT NULL)
