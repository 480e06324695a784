-- The output store after appending the labelled complete articles twice.
WITH requests AS (
    SELECT *,
           md5('请分析以下新闻的标题党类型：' || chr(10) || '标题：' || title || chr(10) || '内容：' || content) AS h
    FROM articles
    WHERE title IS NOT NULL AND title <> ''
      AND title NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND content IS NOT NULL AND content <> ''
      AND content NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
),
labelled AS (
    SELECT row_id, h,
           CASE WHEN substr(h, 1, 1) IN ('0', '1', '2', '3', '4') THEN '未知' ELSE 'C' || substr(h, 2, 1) END AS coarse,
           CASE WHEN substr(h, 1, 1) IN ('0', '1', '2', '3', '4') THEN '未知' ELSE 'F' || substr(h, 2, 2) END AS fine,
           CASE substr(h, 1, 1) WHEN '0' THEN 'API 调用异常' WHEN '1' THEN 'API 返回空' WHEN '2' THEN '解析出错'
                WHEN '3' THEN '未知' WHEN '4' THEN 'last：' || substr(h, 1, 8) ELSE substr(h, 1, 8) END AS reason,
           CASE WHEN substr(h, 1, 1) IN ('0', '1', '2', '3', '4') THEN '未知'
                ELSE 'M' || substr(h, 4, 1) || ',M' || substr(h, 5, 1) END AS multi,
           CASE substr(h, 1, 1) WHEN '0' THEN 'call_error' WHEN '1' THEN 'empty_response'
                WHEN '2' THEN 'parse_error' ELSE 'ok' END AS status
    FROM requests
)
SELECT row_id, CAST(2 AS BIGINT) AS copies, coarse, fine, reason, multi, status FROM labelled
