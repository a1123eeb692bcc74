"""One module per business domain; every job takes ``(spark, data_dir)``.

``loyalty``, ``delivery``, ``subscription``, ``ledger``, ``weekly``,
``clickstream``, ``retail`` and ``interest``.  Each job sits next to a DuckDB
statement (a ``*_SQL`` constant) that states the same result over the raw
tables; ``sqltext`` holds the shared SQL fragments.
"""
