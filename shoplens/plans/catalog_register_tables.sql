-- The three sales tables.
SELECT * FROM (VALUES ('calendar_days'), ('stock_lines'), ('stock_orders')) t(table_name)
