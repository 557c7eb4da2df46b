-- Part-type sets per order at support 0.092.
WITH RECURSIVE bi0 AS (SELECT DISTINCT l_orderkey AS id, p_type AS item FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_type IS NOT NULL),
baskets AS (SELECT id, list_sort(list(item)) AS items FROM bi0 GROUP BY id),
k AS (SELECT ceil(0.092::DOUBLE * count(*)) AS min_count FROM baskets),
singles AS (SELECT item, count(*) AS f FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item
            HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
bi AS (SELECT id, item FROM (SELECT id AS id, unnest(items) AS item FROM baskets) WHERE item IN (SELECT item FROM singles)),
sub(id, items, hi) AS (
  SELECT id, [item], item FROM bi
  UNION ALL
  SELECT s.id, list_append(s.items, b.item), b.item FROM sub s JOIN bi b ON b.id = s.id AND b.item > s.hi),
fi AS (SELECT items, count(*) AS freq FROM sub GROUP BY items HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k))
SELECT items, freq FROM fi
