-- Product-code rules at support 0.092 and confidence 0.8.
WITH RECURSIVE baskets AS (SELECT basket_id AS id, list_sort(list(DISTINCT item_code)) AS items FROM basket_items
            WHERE item_code IS NOT NULL GROUP BY basket_id),
k AS (SELECT ceil(0.092::DOUBLE * count(*)) AS min_count FROM baskets),
singles AS (SELECT item, count(*) AS f FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item
            HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
bi AS (SELECT id, item FROM (SELECT id AS id, unnest(items) AS item FROM baskets) WHERE item IN (SELECT item FROM singles)),
sub(id, items, hi) AS (
  SELECT id, [item], item FROM bi
  UNION ALL
  SELECT s.id, list_append(s.items, b.item), b.item FROM sub s JOIN bi b ON b.id = s.id AND b.item > s.hi),
fi AS (SELECT items, count(*) AS freq FROM sub GROUP BY items HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
cand AS (SELECT items, freq, unnest(items) AS y FROM fi WHERE len(items) > 1),
rules AS (SELECT list_filter(c.items, lambda x: x <> c.y) AS antecedent, c.y AS consequent,
                 c.freq::DOUBLE / a.freq::DOUBLE AS confidence
          FROM cand c JOIN fi a ON a.items = list_filter(c.items, lambda x: x <> c.y)
          WHERE c.freq::DOUBLE / a.freq::DOUBLE >= 0.8::DOUBLE)
SELECT antecedent, consequent, confidence FROM rules
