-- BTC/USDT keyed history rows after now - 1 hour with profit at or above 0.0, newest first.
WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp ORDER BY batch_id DESC, written_at DESC, profit_pct DESC) AS rn FROM arb_history) WHERE rn = 1)
SELECT timestamp, trading_pair, buy_exchange, sell_exchange, buy_price, sell_price, profit_pct, volume_limit
FROM v
WHERE trading_pair = 'BTC/USDT' AND timestamp > TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 1 HOUR
  AND profit_pct >= 0.0
ORDER BY timestamp DESC
