"""Structured Streaming versions of the incremental jobs.

Each job reads a landing folder (or a glob over landed files) as a stream
with a declared schema, keeps its progress in a checkpoint folder, and writes
into a :class:`~gridcast.sources.store.TableStore` through ``foreachBatch``
with keyed, idempotent appends, so a restart neither loses nor repeats rows.
"""
