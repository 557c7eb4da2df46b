-- Distinct non-null product codes per basket.
WITH baskets AS (SELECT basket_id AS id, list_sort(list(DISTINCT item_code)) AS items FROM basket_items
            WHERE item_code IS NOT NULL GROUP BY basket_id)
SELECT id AS basket_id, items, CAST(len(items) AS INTEGER) AS n_items FROM baskets
