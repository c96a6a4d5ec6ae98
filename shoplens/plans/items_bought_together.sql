-- Items bought in the same orders, with confidence both ways and lift.
WITH p AS (SELECT DISTINCT ordernumber, itemid FROM stock_lines WHERE number > 0),
i AS (SELECT itemid, count(*) AS n FROM p GROUP BY 1),
o AS (SELECT count(DISTINCT ordernumber) AS n FROM p),
b AS (
  SELECT x.itemid AS item_a, y.itemid AS item_b, count(*) AS n_orders
  FROM p x JOIN p y ON x.ordernumber = y.ordernumber AND x.itemid < y.itemid GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT item_a, item_b, n_orders, n_orders / a.n AS a_to_b, n_orders / c.n AS b_to_a, (n_orders / a.n) / (c.n / o.n) AS lift
FROM b JOIN i a ON a.itemid = item_a JOIN i c ON c.itemid = item_b, o
