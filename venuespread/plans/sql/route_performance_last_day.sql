-- Per (buy, sell) exchange route: count, total, mean and best profit after now - 24 hours.
WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp ORDER BY batch_id DESC, written_at DESC, profit_pct DESC) AS rn FROM arb_history) WHERE rn = 1)
SELECT buy_exchange, sell_exchange, count(*)::BIGINT AS opportunities, sum(profit_pct) AS total_profit,
       sum(profit_pct) / count(*) AS avg_profit, max(profit_pct) AS max_profit
FROM v WHERE timestamp > TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY buy_exchange, sell_exchange
