-- Distinct consequents of all applicable rules per user.
WITH RECURSIVE parsed AS (
  SELECT line_id, file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS ints
  FROM basket_lines),
classified AS (
  SELECT *, len(list_filter(ints, lambda x: x IS NULL)) = 0 AS ok FROM parsed),
valid AS (
  SELECT line_id, ints AS items FROM classified WHERE ok AND len(list_distinct(ints)) = len(ints)),
uparsed AS (
  SELECT user_no, file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS ints
  FROM user_lines),
uclassified AS (
  SELECT *, len(list_filter(ints, lambda x: x IS NULL)) = 0 AS ok FROM uparsed),
users AS (
  SELECT user_no, list_sort(list_distinct(ints)) AS items FROM uclassified WHERE ok),
k AS (SELECT ceil(0.092::DOUBLE * count(*)) AS min_count FROM valid),
singles AS (SELECT item, count(*) AS f FROM (SELECT unnest(items) AS item FROM valid) GROUP BY item
            HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
bi AS (SELECT id, item FROM (SELECT line_id AS id, unnest(items) AS item FROM valid) WHERE item IN (SELECT item FROM singles)),
sub(id, items, hi) AS (
  SELECT id, [item], item FROM bi
  UNION ALL
  SELECT s.id, list_append(s.items, b.item), b.item FROM sub s JOIN bi b ON b.id = s.id AND b.item > s.hi),
fi AS (SELECT items, count(*) AS freq FROM sub GROUP BY items HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
cand AS (SELECT items, freq, unnest(items) AS y FROM fi WHERE len(items) > 1),
rules AS (SELECT list_filter(c.items, lambda x: x <> c.y) AS antecedent, c.y AS consequent,
                 c.freq::DOUBLE / a.freq::DOUBLE AS confidence
          FROM cand c JOIN fi a ON a.items = list_filter(c.items, lambda x: x <> c.y)
          WHERE c.freq::DOUBLE / a.freq::DOUBLE >= 0.8::DOUBLE),
pairs AS (SELECT u.user_no, r.antecedent, r.consequent, r.confidence FROM users u JOIN rules r
          ON list_has_all(u.items, r.antecedent) AND NOT list_contains(u.items, r.consequent)),
best AS (SELECT user_no, arg_min(consequent, (-confidence, CAST(consequent AS VARCHAR))) AS item FROM pairs GROUP BY user_no),
recs AS (SELECT u.user_no, b.item FROM users u LEFT JOIN best b USING (user_no))
SELECT u.user_no, coalesce(p.items, []::INTEGER[]) AS items FROM users u LEFT JOIN (SELECT user_no, list_sort(list_distinct(list(consequent))) AS items FROM pairs GROUP BY user_no) p USING (user_no)
