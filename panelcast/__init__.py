"""panelcast: a Spark-native market time-series engine.

Daily prices, macroeconomic series and news headlines are turned into
per-ticker features, forward-looking labels, a calibrated boosted-tree
classifier with walk-forward validation, and a three-to-four month outlook
per ticker.  Every step is a DataFrame (or Spark ML) operator over one panel
keyed by ``(ticker, date)``, with all tickers in one plan.

Sub-packages:

* ``sources``   -- landed-file readers, ingest jobs, upserts and writers
* ``functions`` -- column helpers shared by the operators (rolling frames, ...)
* ``operators`` -- features, labels, datasets, metrics, models, decisions
* ``plans``     -- jobs over a folder of landed tables and end-to-end runs
* ``streaming`` -- Structured Streaming ingest of bars and articles
"""

__version__ = "0.1.0"
