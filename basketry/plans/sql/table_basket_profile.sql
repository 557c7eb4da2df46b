-- Profile of the item rows table and its baskets.
WITH baskets AS (SELECT basket_id AS id, list_sort(list(DISTINCT item_code)) AS items FROM basket_items
            WHERE item_code IS NOT NULL GROUP BY basket_id)
SELECT (SELECT count(*) FROM basket_items) AS rows, (SELECT count(*) FROM basket_items WHERE item_code IS NULL) AS null_code_rows,
       count(*) AS records, (SELECT count(DISTINCT item_code) FROM basket_items) AS items,
       CAST(min(len(items)) AS INTEGER) AS min_len, CAST(max(len(items)) AS INTEGER) AS max_len, avg(len(items))::DOUBLE AS avg_len
FROM baskets
