"""venuespread: cross-venue price-spread analytics on Spark.

Captured venue responses are normalised into quotes, each venue's last price is
carried forward into per-tick snapshots, and the cheapest and dearest venue of
every snapshot yields an arbitrage opportunity.  Opportunities are kept in a
keyed history log and a short-lived recent set, and a handful of reports
(current opportunities, a pair's history, venue performance, a monitor board)
are answered from those stores.  Every step is a DataFrame transformation, so
the same code serves batch replays and Structured Streaming.
"""

__version__ = "0.1.0"
