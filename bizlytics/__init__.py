"""Business analytics on Spark DataFrames.

The package answers the recurring questions of eight business domains
(loyalty, delivery, subscription, ledger, weekly sales, clickstream, retail and
an audience-interest panel) with plain DataFrame plans that Catalyst can
optimise end to end:

* ``sources``   – typed readers for the raw tables and the sinks that write
                  cleaned tables (overwrite, partitioned, quarantine, upsert).
* ``functions`` – column expressions: exact half-up ratios, text cleaning,
                  calendar parsing.
* ``operators`` – reusable DataFrame operators: top-k per group, shares of a
                  total, nearest-rank percentiles, state transitions, running
                  balances, before/after comparisons, funnels, baskets.
* ``plans``     – one module per domain with one job per question.  Every job
                  takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs that keep summaries current.
"""

__version__ = "0.1.0"
