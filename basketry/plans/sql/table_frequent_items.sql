-- Product codes in at least ceil(0.092 * N) baskets.
WITH baskets AS (SELECT basket_id AS id, list_sort(list(DISTINCT item_code)) AS items FROM basket_items
            WHERE item_code IS NOT NULL GROUP BY basket_id),
k AS (SELECT ceil(0.092::DOUBLE * count(*)) AS min_count FROM baskets)
SELECT item AS item_code, count(*) AS freq FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY item
HAVING count(*) >= (SELECT min_count FROM k)
