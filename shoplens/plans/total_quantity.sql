-- Sum of the quantity column over all order lines.
SELECT sum(number)::BIGINT AS total FROM stock_lines
