-- One exchange-to-price map per one-minute tick and pair, every carried price, before the quorum.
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
), subscribed AS (
    SELECT * FROM valid
    WHERE exchange <> 'binance' OR (exchange, symbol) IN (SELECT (exchange, symbol) FROM feed_symbols)
), paired AS (
    SELECT *, CASE exchange WHEN 'binance' THEN replace(symbol, 'USDT', '/USDT')
                            WHEN 'coinbase' THEN replace(symbol, '-USD', '/USDT')
                            ELSE CASE WHEN contains(symbol, 'XBT') THEN 'BTC/USDT' ELSE replace(symbol, 'USDT', '/USDT') END
              END AS trading_pair
    FROM subscribed WHERE exchange IN (SELECT exchange FROM feed_symbols)
), quotes AS (
    SELECT seq, any_value(ts) AS ts, arg_max(exchange, pos) AS exchange, trading_pair, arg_max(price, pos) AS price
    FROM paired WHERE trading_pair IN (SELECT trading_pair FROM watch_pairs)
    GROUP BY seq, trading_pair
), per_tick AS (
    SELECT exchange, trading_pair, to_timestamp(floor(epoch(ts) / 60) * 60 + 60) AS tick,
           arg_max(price, (ts, seq)) AS price
    FROM quotes GROUP BY ALL
), series AS (
    SELECT exchange, trading_pair, min(tick) AS first_tick FROM per_tick GROUP BY ALL
), grid AS (
    SELECT exchange, trading_pair, unnest(generate_series(first_tick, (SELECT max(tick) FROM per_tick), INTERVAL 1 MINUTE)) AS tick
    FROM series
), filled AS (
    SELECT g.tick, g.trading_pair, g.exchange, p.price
    FROM grid g ASOF JOIN per_tick p
      ON g.exchange = p.exchange AND g.trading_pair = p.trading_pair AND g.tick >= p.tick
)
SELECT tick AS timestamp, trading_pair, map(list(exchange ORDER BY exchange), list(price ORDER BY exchange)) AS prices
FROM filled GROUP BY tick, trading_pair
