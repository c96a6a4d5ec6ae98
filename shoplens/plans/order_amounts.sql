-- Per (dateid, ordernumber) of joined rows: summed amount in cents and joined row count.
SELECT o.dateid, o.ordernumber, sum(l.amount::DECIMAL(18,2))::DOUBLE AS amount, count(*)::BIGINT AS n_lines
FROM stock_orders o JOIN stock_lines l ON o.ordernumber = l.ordernumber
GROUP BY o.dateid, o.ordernumber
