-- Each message's spread from its own non-null finite prices: at least two, lowest non-zero.
WITH objects AS (
    SELECT msg_offset, value::JSON AS j
    FROM price_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), fields AS (
    SELECT msg_offset,
           j->>'timestamp' AS ts_text,
           j->>'trading_pair' AS trading_pair,
           json_transform(j->'prices', '"MAP(VARCHAR, DOUBLE)"') AS prices
    FROM objects
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN try_strptime(ts_text, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS event_time
    FROM fields
), usable AS (
    SELECT msg_offset, list_filter(map_values(prices), lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)) AS u
    FROM fields
)
SELECT msg_offset, list_max(u) - list_min(u) AS max_diff, (list_max(u) - list_min(u)) / list_min(u) * 100 AS max_diff_pct
FROM usable WHERE len(u) >= 2 AND list_min(u) <> 0
