-- Per order: item codes concatenated by line order, and the summed quantity.
SELECT ordernumber,
       string_agg(itemid, '' ORDER BY rownum, itemid) AS items,
       sum(number)::BIGINT AS quantity
FROM stock_lines
GROUP BY ordernumber
