"""Writers: the Parquet current table, a relational database, a search index, the topic."""
