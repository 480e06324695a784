-- Per model and reply shape, the calls with reply text that had that shape.
WITH calls AS (SELECT DISTINCT call_id, model, content FROM replies WHERE content IS NOT NULL),
lines AS (
    SELECT call_id,
           unnest(string_split(content, chr(10))) AS raw,
           unnest(generate_series(1, len(string_split(content, chr(10))))) AS pos
    FROM calls
),
stripped AS (
    SELECT call_id, pos, regexp_replace(raw, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS line FROM lines
),
entries AS (
    SELECT call_id, regexp_replace(substr(line, 1, strpos(line, '：') - 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS key
    FROM stripped WHERE strpos(line, '：') > 0
),
keyinfo AS (
    SELECT c.call_id,
           coalesce(bool_or(e.key NOT IN ('粗颗粒分类', '细颗粒分类', '原因', '多分类')
                            AND (strpos(e.key, '粗颗粒分类') > 0 OR strpos(e.key, '细颗粒分类') > 0
                                 OR strpos(e.key, '原因') > 0 OR strpos(e.key, '多分类') > 0)), false) AS decorated,
           count(DISTINCT e.key) FILTER (WHERE e.key IN ('粗颗粒分类', '细颗粒分类', '原因', '多分类')) AS present_fields
    FROM calls c LEFT JOIN entries e ON c.call_id = e.call_id
    GROUP BY c.call_id
),
first_lines AS (SELECT call_id, arg_min(line, pos) AS first_line FROM stripped WHERE line <> '' GROUP BY call_id),
flagged AS (
    SELECT c.call_id, c.model,
           list_filter([
               CASE WHEN c.content = '' THEN 'empty' END,
               CASE WHEN starts_with(c.content, chr(8203)) THEN 'leading_zero_width' END,
               CASE WHEN strpos(c.content, chr(13)) > 0 THEN 'cr_line_ends' END,
               CASE WHEN strpos(c.content, '：') = 0 AND strpos(c.content, ':') > 0 THEN 'ascii_colons' END,
               CASE WHEN k.decorated THEN 'decorated_keys' END,
               CASE WHEN f.first_line IS NOT NULL AND strpos(f.first_line, '：') = 0 THEN 'preamble' END,
               CASE WHEN k.present_fields < 4 THEN 'missing_fields' END
           ], lambda x: x IS NOT NULL) AS shapes
    FROM calls c JOIN keyinfo k ON c.call_id = k.call_id LEFT JOIN first_lines f ON c.call_id = f.call_id
),
shaped AS (
    SELECT call_id, model, unnest(CASE WHEN len(shapes) = 0 THEN ['well_formed'] ELSE shapes END) AS shape
    FROM flagged
)
SELECT model, shape, count(DISTINCT call_id) AS calls FROM shaped GROUP BY model, shape
