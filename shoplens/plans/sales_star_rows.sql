-- Order lines joined to their header and calendar day.
SELECT o.ordernumber, o.dateid, o.locationid, c.theyear::INTEGER AS theyear, c.month::INTEGER AS month,
       l.rownum, l.itemid, l.number, l.price, l.amount
FROM stock_orders o
JOIN stock_lines l ON o.ordernumber = l.ordernumber
JOIN calendar_days c ON o.dateid = c.dateid
