-- Distinct words per document, histogram.
WITH words AS (SELECT doc_id, regexp_extract_all(lower(text), '[a-z]+') AS w FROM documents WHERE text IS NOT NULL),
baskets AS (SELECT doc_id, list_distinct(flatten(list(w))) AS items FROM words WHERE len(w) > 0 GROUP BY doc_id),
buckets(bucket, ord) AS (VALUES ('<=10', 0), ('11-100', 1), ('101-500', 2), ('501-800', 3), ('801-1000', 4), ('1001-1195', 5), ('>1195', 6)),
labelled AS (SELECT CASE WHEN len(items) <= 10 THEN '<=10' WHEN len(items) <= 100 THEN '11-100' WHEN len(items) <= 500 THEN '101-500'
              WHEN len(items) <= 800 THEN '501-800' WHEN len(items) <= 1000 THEN '801-1000' WHEN len(items) <= 1195 THEN '1001-1195'
              ELSE '>1195' END AS bucket FROM baskets)
SELECT b.bucket, count(l.bucket) AS lines FROM buckets b LEFT JOIN labelled l USING (bucket) GROUP BY b.bucket
