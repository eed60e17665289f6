-- Live recent-set opportunities with profit at or above 0.5, all pairs, in descending key order.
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
)
SELECT cache_key, timestamp, trading_pair, buy_exchange, sell_exchange, buy_price, sell_price, profit_pct, volume_limit
FROM live WHERE timestamp IS NOT NULL AND profit_pct >= 0.5
ORDER BY cache_key DESC
