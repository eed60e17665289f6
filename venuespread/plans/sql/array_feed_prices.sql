-- Array-feed responses to (seq, ts, symbol, price): valid items only, the later repeat of a symbol winning.
WITH responses AS (
    SELECT DISTINCT seq, ts, exchange, symbol, CASE WHEN json_valid(body) THEN body END AS body FROM feed_responses
), arrays AS (
    SELECT seq, ts, body::JSON AS j FROM responses
    WHERE exchange = 'binance' AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), array_items AS (
    SELECT seq, ts, unnest(json_extract(j, '$[*]')) AS it, generate_subscripts(json_extract(j, '$[*]'), 1) AS pos
    FROM arrays
), array_valid AS (
    SELECT seq, ts, 'binance' AS exchange, pos, it->>'symbol' AS symbol, it->>'price' AS price_text
    FROM array_items
    WHERE json_type(it) = 'OBJECT' AND it->>'symbol' IS NOT NULL AND json_exists(it, '$.price')
), maps AS (
    SELECT seq, ts, body::JSON->'result' AS result FROM responses
    WHERE exchange = 'kraken' AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_type(body::JSON->'result') = 'OBJECT'
), map_keys AS (
    SELECT seq, ts, result, unnest(json_keys(result)) AS symbol, generate_subscripts(json_keys(result), 1) AS pos FROM maps
), map_valid AS (
    SELECT seq, ts, 'kraken' AS exchange, pos, symbol,
           json_extract(result, '$."' || symbol || '".c[0]')->>'$' AS price_text
    FROM map_keys
), spots AS (
    SELECT seq, ts, 'coinbase' AS exchange, 0 AS pos, symbol, body::JSON->'data'->>'amount' AS price_text
    FROM responses
    WHERE exchange = 'coinbase' AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_type(body::JSON->'data') = 'OBJECT' AND json_exists(body::JSON->'data', '$.amount')
), entries AS (
    SELECT * FROM array_valid UNION ALL SELECT * FROM map_valid UNION ALL SELECT * FROM spots
), valid AS (
    SELECT seq, ts, exchange, pos, symbol, TRY_CAST(price_text AS DOUBLE) AS price FROM entries
    WHERE regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT isinf(TRY_CAST(price_text AS DOUBLE))
)
SELECT seq, any_value(ts) AS ts, symbol, arg_max(price, pos) AS price
FROM valid WHERE exchange = 'binance' GROUP BY seq, symbol
