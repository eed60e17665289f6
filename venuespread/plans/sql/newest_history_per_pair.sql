-- Every stored pair's keyed history row with the greatest timestamp.
WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp ORDER BY batch_id DESC, written_at DESC, profit_pct DESC) AS rn FROM arb_history) WHERE rn = 1)
SELECT timestamp, trading_pair, buy_exchange, sell_exchange, buy_price, sell_price, profit_pct, volume_limit
FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair ORDER BY timestamp DESC) AS r FROM v)
WHERE r = 1
