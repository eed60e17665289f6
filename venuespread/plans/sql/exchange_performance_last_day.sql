-- Per exchange, buy- and sell-side statistics of keyed history rows after now - 24 hours.
WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp ORDER BY batch_id DESC, written_at DESC, profit_pct DESC) AS rn FROM arb_history) WHERE rn = 1),
sides AS (
    SELECT buy_exchange AS exchange, 1 AS b, 0 AS s, profit_pct AS pb, 0.0 AS ps FROM v WHERE timestamp > TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 24 HOUR
    UNION ALL
    SELECT sell_exchange, 0, 1, 0.0, profit_pct FROM v WHERE timestamp > TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 24 HOUR
)
SELECT exchange, sum(b)::BIGINT AS buy_count, sum(s)::BIGINT AS sell_count,
       sum(pb)::DOUBLE AS total_profit_buy, sum(ps)::DOUBLE AS total_profit_sell,
       CASE WHEN sum(b) > 0 THEN sum(pb) / sum(b) ELSE 0.0 END::DOUBLE AS avg_profit_buy,
       CASE WHEN sum(s) > 0 THEN sum(ps) / sum(s) ELSE 0.0 END::DOUBLE AS avg_profit_sell
FROM sides GROUP BY exchange
