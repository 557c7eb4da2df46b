-- Raw token-count histogram of basket_lines with an overflow bucket.
WITH buckets(bucket, ord) AS (VALUES ('<=10', 0), ('11-100', 1), ('101-500', 2), ('501-800', 3),
                                     ('801-1000', 4), ('1001-1195', 5), ('>1195', 6)),
lens AS (SELECT len(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ')) AS n FROM basket_lines),
labelled AS (
  SELECT CASE WHEN n <= 10 THEN '<=10' WHEN n <= 100 THEN '11-100' WHEN n <= 500 THEN '101-500'
              WHEN n <= 800 THEN '501-800' WHEN n <= 1000 THEN '801-1000' WHEN n <= 1195 THEN '1001-1195'
              ELSE '>1195' END AS bucket FROM lens)
SELECT b.bucket, count(l.bucket) AS lines FROM buckets b LEFT JOIN labelled l USING (bucket) GROUP BY b.bucket
