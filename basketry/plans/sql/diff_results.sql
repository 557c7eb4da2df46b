-- Positions where the two runs' line sequences differ.
WITH l AS (SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS position, line FROM report_lines WHERE run = 'Freq'),
r AS (SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS position, line FROM report_lines WHERE run = 'FreqM'),
d AS (SELECT coalesce(l.position, r.position) AS position, l.line AS "left", r.line AS "right"
      FROM l FULL OUTER JOIN r ON l.position = r.position WHERE l.line IS DISTINCT FROM r.line)
SELECT position, "left", "right" FROM d
