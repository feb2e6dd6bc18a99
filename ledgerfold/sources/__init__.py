"""Reading and writing the order system's tables.

Parquet tables with their declared schemas, headerless tab-separated
exports (exact line numbers, carriage-return cleaning, encoding detection,
typed casts with a quarantine of bad lines), header CSV sheets, JDBC copies
in parallel key ranges, and catalog or key-clustered writes.
"""
