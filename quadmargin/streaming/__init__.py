"""Structured Streaming jobs that keep merged tables current as deliveries arrive.

Each job reads its table as a file stream with a fixed schema and aggregates it to the same merge state that the batch
jobs use (a max/min semilattice per key).  Spark keeps this state in its state store and hands over the keys that a
micro-batch changes.  Their states are appended as plain Parquet, or their results are written per batch.  Reading a table
of states merges them, which gives exactly the result of the batch job over all rows read so far.

The state holds every key, so give large tables the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""
