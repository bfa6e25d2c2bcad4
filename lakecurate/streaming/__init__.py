"""Structured Streaming jobs over the raw zone: landing, error routing, counts, dedup, curation.

Every job takes a streaming DataFrame and a checkpoint location, so a stop and a restart from
the checkpoint neither loses nor repeats input. Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writers that overwrite what a batch id wrote, so a replayed batch rewrites
the same output instead of adding to it.
"""
