-- Each visit's payload, rewritten token by token as strict JSON, and the members of its first series.
WITH tokenised AS (
    SELECT DISTINCT *, regexp_extract_all(
        payload, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[\pL\d_$]+(?:\s*:)?|[\[{,]\s*,|,\s*[\]}]|.'
    ) AS tokens
    FROM rating_payloads
), rewritten AS (
    SELECT * EXCLUDE (tokens), array_to_string(list_transform(tokens, lambda token: CASE
        WHEN token LIKE '''%''' THEN '"' || regexp_replace(replace(token[2:-2], '\''', ''''), '\\?"', '\\"', 'g') || '"'
        WHEN token LIKE '_%:' THEN '"' || rtrim(token, ' :') || '":'
        WHEN token LIKE ',%]' OR token LIKE ',%}' THEN token[-1]
        WHEN token = 'undefined' THEN 'null'
        WHEN lower(token) IN ('nan', 'inf', 'infinity') THEN '?'
        ELSE token
    END), '') AS strict
    FROM tokenised
), parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(strict) THEN strict END, '$[0].values') AS series FROM rewritten
)
SELECT batch_id, page_seq, app_name, fetched_at, payload,
    CASE WHEN json_type(series) = 'ARRAY' THEN json_extract(series, '$[*]') END AS points,
    coalesce(len(list_filter(points, lambda point: json_type(point) IS DISTINCT FROM 'ARRAY')) = 0, false)
        AS well_formed
FROM parsed
