-- The history log as its keyed table: per (trading_pair, timestamp) the version with the
-- greatest batch_id, then the latest written_at, then the greatest profit_pct.
SELECT timestamp, trading_pair, buy_exchange, sell_exchange, buy_price, sell_price, profit_pct,
       volume_limit, event_date, batch_id, written_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp
                                 ORDER BY batch_id DESC, written_at DESC, profit_pct DESC,
                                          buy_exchange DESC, sell_exchange DESC, buy_price DESC,
                                          sell_price DESC) AS rn
    FROM arb_history
) WHERE rn = 1
