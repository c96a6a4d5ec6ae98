-- Per (calendar year, item): summed amount in cents and summed quantity.
SELECT c.theyear::INTEGER AS theyear, l.itemid,
       sum(l.amount::DECIMAL(18,2))::DOUBLE AS amount, sum(l.number)::BIGINT AS quantity
FROM stock_orders o
JOIN stock_lines l ON o.ordernumber = l.ordernumber
JOIN calendar_days c ON o.dateid = c.dateid
GROUP BY c.theyear, l.itemid
