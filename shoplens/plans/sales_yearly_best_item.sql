-- Per calendar year: every item whose summed amount equals the year's maximum.
WITH sums AS (
  SELECT c.theyear, l.itemid, sum(l.amount::DECIMAL(18,2)) AS amount
  FROM stock_orders o
  JOIN stock_lines l ON o.ordernumber = l.ordernumber
  JOIN calendar_days c ON o.dateid = c.dateid
  GROUP BY c.theyear, l.itemid
), best AS (
  SELECT theyear, max(amount) AS amount FROM sums GROUP BY theyear
)
SELECT DISTINCT s.theyear::INTEGER AS theyear, s.itemid, s.amount::DOUBLE AS max_amount
FROM sums s JOIN best b ON s.theyear = b.theyear AND s.amount = b.amount
ORDER BY theyear, itemid
