-- Order brand baskets at support 0.002 and confidence 0.15.
WITH RECURSIVE bi0 AS (SELECT DISTINCT l_orderkey AS id, CAST(regexp_extract(p_brand, '^Brand#([0-9]+)$', 1) AS INTEGER) AS item
       FROM lineitem JOIN part ON l_partkey = p_partkey WHERE regexp_full_match(p_brand, 'Brand#[0-9]+')),
baskets AS (SELECT id, list_sort(list(item)) AS items FROM bi0 GROUP BY id),
k AS (SELECT ceil(0.002::DOUBLE * count(*)) AS min_count FROM baskets),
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
          WHERE c.freq::DOUBLE / a.freq::DOUBLE >= 0.15::DOUBLE),
pairs AS (SELECT u.id, r.antecedent, r.consequent, r.confidence FROM baskets u JOIN rules r
          ON list_has_all(u.items, r.antecedent) AND NOT list_contains(u.items, r.consequent)),
best AS (SELECT id, arg_min(consequent, (-confidence, CAST(consequent AS VARCHAR))) AS item FROM pairs GROUP BY id),
recs AS (SELECT u.id, b.item FROM baskets u LEFT JOIN best b USING (id))
SELECT items, freq FROM fi
