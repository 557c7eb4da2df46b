-- Well-formed user lines as sets of distinct items, ascending.
WITH parsed AS (
  SELECT user_no, file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END) AS ints
  FROM user_lines),
classified AS (
  SELECT *, len(list_filter(ints, lambda x: x IS NULL)) = 0 AS ok FROM parsed),
users AS (
  SELECT user_no, list_sort(list_distinct(ints)) AS items FROM classified WHERE ok)
SELECT user_no, items, CAST(len(items) AS INTEGER) AS n_items FROM users
