-- Per calendar year: distinct orders with lines and their total line amount in exact cents.
SELECT c.theyear::INTEGER AS theyear,
       count(DISTINCT o.ordernumber)::BIGINT AS order_count,
       sum(l.amount::DECIMAL(18,2))::DOUBLE AS amount
FROM stock_orders o
JOIN stock_lines l ON o.ordernumber = l.ordernumber
JOIN calendar_days c ON o.dateid = c.dateid
GROUP BY c.theyear
ORDER BY c.theyear
