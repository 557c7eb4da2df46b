-- Valid baskets cut to their frequent items, most frequent first.
WITH parsed AS (
  SELECT line_id, file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS ints
  FROM basket_lines),
classified AS (
  SELECT *, len(list_filter(ints, lambda x: x IS NULL)) = 0 AS ok FROM parsed),
valid AS (
  SELECT line_id, ints AS items FROM classified WHERE ok AND len(list_distinct(ints)) = len(ints)),
k AS (SELECT ceil(0.092::DOUBLE * count(*)) AS min_count FROM valid),
counts AS (SELECT item, count(*) AS freq FROM (SELECT unnest(items) AS item FROM valid) GROUP BY item),
ranks AS (SELECT item, row_number() OVER (ORDER BY freq DESC, item) - 1 AS rnk
          FROM counts WHERE freq >= (SELECT min_count FROM k)),
kept AS (SELECT v.line_id, list(r.item ORDER BY r.rnk) AS items
         FROM (SELECT line_id, unnest(items) AS item FROM valid) v JOIN ranks r USING (item)
         GROUP BY v.line_id)
SELECT v.line_id, coalesce(kept.items, []::INTEGER[]) AS items FROM valid v LEFT JOIN kept USING (line_id)
