-- Valid baskets: well-formed lines that name no integer twice.
WITH parsed AS (
  SELECT line_id, file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS ints
  FROM basket_lines),
classified AS (
  SELECT *, len(list_filter(ints, lambda x: x IS NULL)) = 0 AS ok FROM parsed),
valid AS (
  SELECT line_id, ints AS items FROM classified WHERE ok AND len(list_distinct(ints)) = len(ints))
SELECT line_id, items, CAST(len(items) AS INTEGER) AS n_items FROM valid
