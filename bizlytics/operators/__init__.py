"""Schema-independent DataFrame operators used by the domain jobs.

``ranking`` (leaders with ties, top-k per group), ``shares`` (share of a
total), ``percentiles`` (exact nearest rank, sketches), ``timeline`` (next row,
state as of a date, running balances), ``compare`` (before/after a date),
``funnel`` (repeat collapsing, visit flags, product funnels), ``baskets``
(item sets bought together), ``quality`` (NULL profiles, orphan keys) and
``periods`` (calendar spines, fixed-width buckets).
"""
