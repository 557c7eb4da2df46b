-- For each pair of brands, the purchases of the first that one of the second follows within 30 days.
WITH brands AS (
  SELECT p_partkey, TRY_CAST(regexp_extract(p_brand, '^Brand#([0-9]+)$', 1) AS INTEGER) AS brand FROM part
  WHERE regexp_full_match(p_brand, 'Brand#[0-9]+')),
bought AS (
  SELECT DISTINCT o_custkey AS who, o_orderkey AS ord, o_orderdate::DATE AS day, brand
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN brands ON l_partkey = p_partkey
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND brand IS NOT NULL),
followed AS (
  SELECT a.brand, b.brand AS later_brand, count(DISTINCT (a.who, a.ord, a.day)) AS followed
  FROM bought a JOIN bought b ON a.who = b.who AND b.day - a.day BETWEEN 1 AND 30
  GROUP BY ALL)
SELECT brand, later_brand, purchases, followed
FROM followed JOIN (SELECT brand, count(*) AS purchases FROM bought GROUP BY brand) USING (brand)
