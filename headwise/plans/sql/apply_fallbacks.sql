-- Status and final labels for every recorded call; failed calls get the fixed fallback labels.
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
parsed AS (
    SELECT c.call_id, c.row_id, c.status,
           coalesce(max(p.value) FILTER (WHERE p.key = '粗颗粒分类'), '未知') AS coarse,
           coalesce(max(p.value) FILTER (WHERE p.key = '细颗粒分类'), '未知') AS fine,
           coalesce(max(p.value) FILTER (WHERE p.key = '原因'), '未知') AS reason,
           coalesce(max(p.value) FILTER (WHERE p.key = '多分类'), '未知') AS multi
    FROM calls c LEFT JOIN pairs p ON c.call_id = p.call_id
    GROUP BY c.call_id, c.row_id, c.status
),
final AS (
    SELECT call_id, row_id, status,
           CASE WHEN status = 'ok' THEN coarse ELSE '未知' END AS coarse,
           CASE WHEN status = 'ok' THEN fine ELSE '未知' END AS fine,
           CASE status WHEN 'ok' THEN reason WHEN 'call_error' THEN 'API 调用异常'
                WHEN 'empty_response' THEN 'API 返回空' ELSE '解析出错' END AS reason,
           CASE WHEN status = 'ok' THEN multi ELSE '未知' END AS multi
    FROM parsed
)
SELECT call_id, status, coarse, fine, reason, multi FROM final
