-- Order lines with exact repeated rows removed.
SELECT DISTINCT ordernumber, rownum, itemid, number, price, amount FROM stock_lines
