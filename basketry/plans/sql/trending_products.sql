-- Each week's ten products whose baskets rose most over the week before.
WITH counted AS (
  SELECT date_trunc('week', ts)::DATE AS week, item_code, count(DISTINCT basket_id) AS baskets
  FROM basket_items
  WHERE item_code IS NOT NULL AND ts IS NOT NULL AND loaded_at <= ts + INTERVAL 28 DAYS
  GROUP BY ALL),
compared AS (
  SELECT c.week, c.item_code, c.baskets, coalesce(b.baskets, 0) AS previous
  FROM counted c LEFT JOIN counted b ON b.item_code = c.item_code AND b.week = c.week - 7
  WHERE c.week - 7 IN (SELECT week FROM counted)),
placed AS (
  SELECT week, row_number() OVER (PARTITION BY week ORDER BY baskets - previous DESC, item_code) - 1 AS position,
         item_code, baskets, previous
  FROM compared WHERE baskets > previous)
SELECT week, position::INTEGER AS position, item_code, baskets, previous FROM placed WHERE position < 10
