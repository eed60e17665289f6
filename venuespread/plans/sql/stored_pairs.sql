-- Every trading pair present in the history log.
SELECT DISTINCT trading_pair FROM arb_history
