-- Itemsets in the display form {a,b}: freq, items in report order.
WITH RECURSIVE parsed AS (
  SELECT line_id, file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS ints
  FROM basket_lines),
classified AS (
  SELECT *, len(list_filter(ints, lambda x: x IS NULL)) = 0 AS ok FROM parsed),
valid AS (
  SELECT line_id, ints AS items FROM classified WHERE ok AND len(list_distinct(ints)) = len(ints)),
k AS (SELECT ceil(0.092::DOUBLE * count(*)) AS min_count FROM valid),
singles AS (SELECT item, count(*) AS f FROM (SELECT unnest(items) AS item FROM valid) GROUP BY item
            HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
bi AS (SELECT id, item FROM (SELECT line_id AS id, unnest(items) AS item FROM valid) WHERE item IN (SELECT item FROM singles)),
sub(id, items, hi) AS (
  SELECT id, [item], item FROM bi
  UNION ALL
  SELECT s.id, list_append(s.items, b.item), b.item FROM sub s JOIN bi b ON b.id = s.id AND b.item > s.hi),
fi AS (SELECT items, count(*) AS freq FROM sub GROUP BY items HAVING count(*) >= (SELECT greatest(min_count, 1) FROM k)),
ordered AS (SELECT f.items, f.freq, list(s.item ORDER BY s.f, s.item DESC) AS ord
            FROM fi f, unnest(f.items) AS u(item) JOIN singles s ON s.item = u.item GROUP BY f.items, f.freq)
SELECT items, '{' || array_to_string(ord, ',') || '}: ' || CAST(freq AS VARCHAR) AS text FROM ordered
