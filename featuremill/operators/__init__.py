"""Generic operators: windows, rolling aggregation, point-in-time joins, latest rows."""
