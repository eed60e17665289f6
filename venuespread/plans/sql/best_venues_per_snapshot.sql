-- Cheapest and dearest venue per (event time, pair) over pooled usable prices, no threshold;
-- ties go to the greatest name and a zero buy price gives a null profit.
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
), entries AS (
    SELECT event_time, trading_pair, e.key AS exchange, e.value AS price
    FROM (SELECT event_time, trading_pair, unnest(map_entries(prices)) AS e
          FROM timed WHERE event_time IS NOT NULL AND trading_pair IS NOT NULL)
    WHERE e.value IS NOT NULL AND NOT isnan(e.value) AND NOT isinf(e.value)
), best AS (
    SELECT event_time AS timestamp, trading_pair,
           max(struct_pack(k := -price, exchange := exchange, price := price)) AS b,
           max(struct_pack(k := price, exchange := exchange)) AS s
    FROM entries GROUP BY event_time, trading_pair
), scored AS (
    SELECT timestamp, trading_pair, b.exchange AS buy_exchange, s.exchange AS sell_exchange,
           b.price AS buy_price, s.k AS sell_price,
           CASE WHEN b.price = 0 THEN NULL ELSE (s.k - b.price) / b.price * 100 END AS profit_pct
    FROM best
)
SELECT timestamp, trading_pair, buy_exchange, sell_exchange, buy_price, sell_price, profit_pct
FROM scored
