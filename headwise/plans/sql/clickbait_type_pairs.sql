-- Pairs of clickbait types that occur in one article, with their lift over chance.
WITH last_calls AS (
    SELECT row_id, content FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY attempt DESC, call_id DESC) AS rn FROM replies)
    WHERE rn = 1 AND error IS NULL AND n_choices >= 1 AND content IS NOT NULL
),
lines AS (
    SELECT row_id, unnest(string_split(content, chr(10))) AS line,
           unnest(generate_series(1, len(string_split(content, chr(10))))) AS pos
    FROM last_calls
),
multi AS (
    SELECT row_id, arg_max(substr(line, strpos(line, '：') + 1), pos) AS value
    FROM lines
    WHERE strpos(line, '：') > 0 AND regexp_replace(substr(line, 1, strpos(line, '：') - 1), '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '多分类'
    GROUP BY row_id
),
types AS (
    SELECT DISTINCT row_id, regexp_replace(part, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS type
    FROM (SELECT row_id, unnest(regexp_split_to_array(value, '[,，、]')) AS part FROM multi)
    WHERE regexp_replace(part, '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') NOT IN ('', '未知')
),
each AS (SELECT type, count(*) AS n FROM types GROUP BY type)
SELECT a.type AS first, b.type AS second, count(*) AS articles,
       count(*) * (SELECT count(DISTINCT row_id) FROM types) / (max(x.n) * max(y.n)) AS lift
FROM types a JOIN types b ON a.row_id = b.row_id AND a.type < b.type
JOIN each x ON x.type = a.type JOIN each y ON y.type = b.type
GROUP BY a.type, b.type
