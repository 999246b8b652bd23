"""Streaming queries that maintain the live tables and handle out-of-order data.

Spark's state store is used where state is bounded: one quote per coin. For queries that accept
arbitrarily late data, state would grow without bound and a watermark would drop rows. These
queries keep their state in the output table or in a separate state table (a *ledger*), and each
micro-batch reads only the affected partitions. Replaying a batch after a restart is idempotent.
"""
