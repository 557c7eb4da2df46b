-- Raw lines whose tokens hold 7368788 and 6843963 and not 4737584.
WITH toks AS (
  SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS t FROM basket_lines)
SELECT count(*) FILTER (WHERE list_contains(t, '7368788') AND list_contains(t, '6843963')
                        AND NOT list_contains(t, '4737584')) AS n_lines
FROM toks
