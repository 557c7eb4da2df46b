-- Baskets and rows per non-null product code over the whole item rows table.
SELECT item_code, count(DISTINCT basket_id) AS baskets, count(*) AS rows
FROM basket_items WHERE item_code IS NOT NULL GROUP BY item_code
