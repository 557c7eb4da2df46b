-- Records, distinct items and lengths of the D and U inputs.
WITH parsed AS (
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
wf AS (SELECT user_no, ints AS items FROM uclassified WHERE ok)
SELECT 'D' AS dataset, count(*) AS records, (SELECT count(DISTINCT i) FROM (SELECT unnest(items) AS i FROM valid)) AS items,
       CAST(min(len(items)) AS INTEGER) AS min_len, CAST(max(len(items)) AS INTEGER) AS max_len, avg(len(items))::DOUBLE AS avg_len FROM valid
UNION ALL
SELECT 'U', count(*), (SELECT count(DISTINCT i) FROM (SELECT unnest(items) AS i FROM wf)),
       CAST(min(len(items)) AS INTEGER), CAST(max(len(items)) AS INTEGER), avg(len(items))::DOUBLE FROM wf
