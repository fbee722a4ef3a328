"""Table operators: deduplication, quantiles, cleaning, star schema, aggregates, reports,
dashboard datasets, data-quality views and balanced joins. Each ``*_sql`` module holds
DuckDB reference SQL for the queries built in its sibling module."""
