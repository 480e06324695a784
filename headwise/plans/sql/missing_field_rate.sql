-- Per label field, how often ok replies lacked the key or left it empty.
WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NOT NULL THEN 'call_error'
                WHEN n_choices IS NULL OR n_choices = 0 THEN 'empty_response'
                WHEN content IS NULL THEN 'parse_error' ELSE 'ok' END AS status
    FROM replies
),
lines AS (
    SELECT call_id,
           unnest(string_split(content, chr(10))) AS raw,
           unnest(generate_series(1, len(string_split(content, chr(10))))) AS pos
    FROM calls
    WHERE content IS NOT NULL
),
stripped AS (
    SELECT call_id, pos, regexp_replace(raw, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS line
    FROM lines
),
entries AS (
    SELECT call_id, pos,
           regexp_replace(substr(line, 1, strpos(line, '：') - 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS key,
           regexp_replace(substr(line, strpos(line, '：') + 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS value
    FROM stripped
    WHERE strpos(line, '：') > 0
),
pairs AS (
    SELECT call_id, key, arg_max(value, pos) AS value FROM entries GROUP BY call_id, key
),
ok AS (SELECT call_id FROM calls WHERE status = 'ok'),
fields AS (SELECT * FROM (VALUES ('粗颗粒分类'), ('细颗粒分类'), ('原因'), ('多分类')) AS f(field))
SELECT f.field,
       (SELECT count(*) FROM ok) AS ok_calls,
       count(*) FILTER (WHERE p.call_id IS NULL) AS absent,
       count(*) FILTER (WHERE p.value = '') AS empty,
       CASE WHEN (SELECT count(*) FROM ok) > 0
            THEN count(*) FILTER (WHERE p.call_id IS NULL) / (SELECT count(*) FROM ok) END AS absent_share
FROM fields f CROSS JOIN ok o
LEFT JOIN pairs p ON p.call_id = o.call_id AND p.key = f.field
GROUP BY f.field
