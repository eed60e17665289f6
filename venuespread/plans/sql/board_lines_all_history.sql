-- Every keyed history row in the monitor's display text: $ and two decimals, percent, UTC clock time.
WITH v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trading_pair, timestamp ORDER BY batch_id DESC, written_at DESC, profit_pct DESC) AS rn FROM arb_history) WHERE rn = 1)
SELECT timestamp, trading_pair AS pair, buy_exchange AS buy_at, sell_exchange AS sell_at,
       '$' || printf('%.2f', buy_price) AS buy_price, '$' || printf('%.2f', sell_price) AS sell_price,
       printf('%.2f', profit_pct) || '%' AS profit, strftime(timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS time
FROM v
