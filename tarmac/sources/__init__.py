"""Sources and sinks: Parquet flight tables, raw CSV text and JDBC databases."""
from tarmac.sources.flights import (
    load_airports,
    load_carriers,
    load_flights,
    load_raw_flights,
    normalise_missing,
    read_flights,
    read_table,
    table_path,
)

__all__ = [
    "load_airports",
    "load_carriers",
    "load_flights",
    "load_raw_flights",
    "normalise_missing",
    "read_flights",
    "read_table",
    "table_path",
]
