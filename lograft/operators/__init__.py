"""DataFrame operators: joins, windows, changelog tables, aggregates and sets."""
