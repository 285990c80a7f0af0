"""Writers: Parquet, JDBC tables and the order-event topic."""
