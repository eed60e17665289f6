-- The monitor board: every stored pair's newest live entry, else its newest history row, as display text.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY written_at DESC) AS r
                   FROM recent_cache WHERE starts_with(cache_key, 'arbitrage:'))
    WHERE r = 1 AND expires_at > TIMESTAMPTZ '2026-03-03 00:00:00+00'
), objects AS (
    SELECT cache_key, expires_at, payload::JSON AS j FROM latest
    WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), live AS (
    SELECT cache_key,
           CASE WHEN regexp_full_match(j->>'timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN try_strptime(j->>'timestamp', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS timestamp,
           j->>'trading_pair' AS trading_pair, j->>'buy_exchange' AS buy_exchange,
           j->>'sell_exchange' AS sell_exchange, (j->>'buy_price')::DOUBLE AS buy_price,
           (j->>'sell_price')::DOUBLE AS sell_price, (j->>'profit_pct')::DOUBLE AS profit_pct,
           (j->>'volume_limit')::DOUBLE AS volume_limit, expires_at
    FROM objects
),
v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp ORDER BY batch_id DESC, written_at DESC, profit_pct DESC) AS rn FROM arb_history) WHERE rn = 1),
hist AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair ORDER BY timestamp DESC) AS r FROM v)
    WHERE r = 1
),
rec AS (
    SELECT * FROM (SELECT *, split_part(cache_key, ':', 2) AS key_pair,
                          row_number() OVER (PARTITION BY split_part(cache_key, ':', 2) ORDER BY cache_key DESC) AS r
                   FROM live WHERE timestamp IS NOT NULL)
    WHERE r = 1
),
board AS (
    SELECT CASE WHEN rec.cache_key IS NOT NULL THEN 'recent' ELSE 'history' END AS source,
       coalesce(rec.timestamp, hist.timestamp AT TIME ZONE 'UTC') AS timestamp,
       hist.trading_pair,
       CASE WHEN rec.cache_key IS NOT NULL THEN rec.buy_exchange ELSE hist.buy_exchange END AS buy_exchange,
       CASE WHEN rec.cache_key IS NOT NULL THEN rec.sell_exchange ELSE hist.sell_exchange END AS sell_exchange,
       CASE WHEN rec.cache_key IS NOT NULL THEN rec.buy_price ELSE hist.buy_price END AS buy_price,
       CASE WHEN rec.cache_key IS NOT NULL THEN rec.sell_price ELSE hist.sell_price END AS sell_price,
       CASE WHEN rec.cache_key IS NOT NULL THEN rec.profit_pct ELSE hist.profit_pct END AS profit_pct,
       CASE WHEN rec.cache_key IS NOT NULL THEN rec.volume_limit ELSE hist.volume_limit END AS volume_limit
FROM hist LEFT JOIN rec ON rec.key_pair = hist.trading_pair
)
SELECT trading_pair AS pair, buy_exchange AS buy_at, sell_exchange AS sell_at,
       '$' || printf('%.2f', buy_price) AS buy_price, '$' || printf('%.2f', sell_price) AS sell_price,
       printf('%.2f', profit_pct) || '%' AS profit,
       strftime(timestamp, '%H:%M:%S') AS time
FROM board
