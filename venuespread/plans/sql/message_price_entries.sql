-- One row per price entry of every message with a parsed time and a pair; null, NaN and infinite prices kept.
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
)
SELECT msg_offset, event_time, trading_pair, e.key AS exchange, e.value AS price
FROM (SELECT msg_offset, event_time, trading_pair, unnest(map_entries(prices)) AS e
      FROM timed WHERE event_time IS NOT NULL AND trading_pair IS NOT NULL)
