"""DataFrame operators of the warehouse: ingestion, attendance, history, audit,
KPIs, data quality, surrogate keys and table layout."""
