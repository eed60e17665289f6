-- Messages that cannot contribute to detection, with the first failing check.
WITH objects AS (
    SELECT msg_offset, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM price_messages
), fields AS (
    SELECT msg_offset, value, j, j->>'timestamp' AS ts_text, j->>'trading_pair' AS trading_pair,
           json_transform(j->'prices', '"MAP(VARCHAR, DOUBLE)"') AS prices
    FROM objects
), checked AS (
    SELECT msg_offset,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN j IS NULL THEN 'bad_json'
                WHEN NOT coalesce(regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'), false)
                     OR try_strptime(ts_text, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) IS NULL THEN 'bad_timestamp'
                WHEN trading_pair IS NULL THEN 'no_pair'
                WHEN coalesce(len(list_filter(map_values(prices), lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), 0) = 0 THEN 'no_prices'
           END AS reason
    FROM fields
)
SELECT msg_offset, reason FROM checked WHERE reason IS NOT NULL
