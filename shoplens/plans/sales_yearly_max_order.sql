-- Per calendar year: the largest per-(dateid, ordernumber) total.
WITH totals AS (
  SELECT o.dateid, o.ordernumber, sum(l.amount::DECIMAL(18,2)) AS amount
  FROM stock_orders o JOIN stock_lines l ON o.ordernumber = l.ordernumber
  GROUP BY o.dateid, o.ordernumber
)
SELECT c.theyear::INTEGER AS theyear, max(t.amount)::DOUBLE AS max_amount
FROM totals t JOIN calendar_days c ON t.dateid = c.dateid
GROUP BY c.theyear
ORDER BY c.theyear DESC
