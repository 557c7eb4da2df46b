-- Brand sets whose own lines, in the orders that hold them all, bring in at least 0.3% of the revenue.
WITH RECURSIVE brands AS (
  SELECT p_partkey, TRY_CAST(regexp_extract(p_brand, '^Brand#([0-9]+)$', 1) AS INTEGER) AS brand FROM part
  WHERE regexp_full_match(p_brand, 'Brand#[0-9]+')),
sold AS (
  SELECT l_orderkey AS ord, brand, sum(greatest(coalesce(l_extendedprice, 0), 0))::DOUBLE AS value
  FROM lineitem JOIN brands ON l_partkey = p_partkey WHERE brand IS NOT NULL GROUP BY ALL),
sets AS (
  SELECT ord, [brand] AS items, value FROM sold
  UNION ALL
  SELECT s.ord, list_append(s.items, n.brand), s.value + n.value FROM sets s JOIN sold n ON n.ord = s.ord AND n.brand > s.items[-1])
SELECT items, count(*) AS orders, sum(value) AS revenue FROM sets GROUP BY items
HAVING sum(value) > 0 AND sum(value) >= 0.003::DOUBLE * (SELECT sum(value) FROM sold)
