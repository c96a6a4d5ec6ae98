-- Rows of the order line table.
SELECT count(*)::BIGINT AS rows_written FROM stock_lines
