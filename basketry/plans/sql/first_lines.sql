-- The first ten basket lines in file order.
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS position, line_id, line
FROM basket_lines ORDER BY file_name, line_no LIMIT 10
