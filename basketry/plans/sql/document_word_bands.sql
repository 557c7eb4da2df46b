-- Documents per size band by distinct words.
WITH words AS (SELECT doc_id, regexp_extract_all(lower(text), '[a-z]+') AS w FROM documents WHERE text IS NOT NULL),
baskets AS (SELECT doc_id, list_distinct(flatten(list(w))) AS items FROM words WHERE len(w) > 0 GROUP BY doc_id),
bands(band, ord) AS (VALUES ('<=25', 0), ('26-50', 1), ('51-100', 2), ('101-500', 3), ('>500', 4)),
labelled AS (SELECT CASE WHEN len(items) <= 25 THEN '<=25' WHEN len(items) <= 50 THEN '26-50'
            WHEN len(items) <= 100 THEN '51-100' WHEN len(items) <= 500 THEN '101-500' ELSE '>500' END AS band FROM baskets)
SELECT b.band, count(l.band) AS docs FROM bands b LEFT JOIN labelled l USING (band) GROUP BY b.band
