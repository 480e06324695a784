-- Label values that a lenient reading of recorded replies finds and the strict rules miss.
WITH last_calls AS (
    SELECT row_id, content FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY attempt DESC, call_id DESC) AS rn FROM replies)
    WHERE rn = 1 AND error IS NULL AND n_choices >= 1 AND content IS NOT NULL
),
strict_lines AS (
    SELECT row_id, unnest(string_split(content, chr(10))) AS line,
           unnest(generate_series(1, len(string_split(content, chr(10))))) AS pos
    FROM last_calls
),
strict AS (
    SELECT row_id, regexp_replace(substr(line, 1, strpos(line, '：') - 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS field,
           arg_max(regexp_replace(substr(line, strpos(line, '：') + 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), pos) AS value
    FROM strict_lines WHERE strpos(line, '：') > 0 GROUP BY ALL
),
loose_lines AS (
    SELECT row_id, translate(line, '：', ':') AS marked, line, pos
    FROM (
        SELECT row_id, unnest(string_split(translate(content, chr(13), chr(10)), chr(10))) AS line,
               unnest(generate_series(1, len(string_split(translate(content, chr(13), chr(10)), chr(10))))) AS pos
        FROM last_calls)
),
loose AS (
    SELECT row_id, pos, regexp_replace(substr(line, 1, strpos(marked, ':') - 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{200B}*.#0-9\-]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{200B}*.#0-9\-]+$', '', 'g') AS field,
           regexp_replace(substr(line, strpos(marked, ':') + 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{200B}*]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{200B}*]+$', '', 'g') AS value
    FROM loose_lines WHERE strpos(marked, ':') > 0
),
lenient AS (SELECT row_id, field, arg_max(value, pos) AS value FROM loose WHERE value <> '' GROUP BY row_id, field)
SELECT l.row_id, l.field, coalesce(s.value, '未知') AS old_value, l.value AS new_value
FROM lenient l LEFT JOIN strict s ON s.row_id = l.row_id AND s.field = l.field
WHERE l.field IN ('粗颗粒分类', '细颗粒分类', '原因', '多分类') AND l.value <> coalesce(s.value, '未知')
