"""Structured Streaming jobs that keep the batch tables current.

Every job runs from ``foreachBatch`` and keeps its state in tables split
into hash buckets of the job's key:

* jobs whose result depends on every row of a key (rolling form, the
  feature table) append each micro-batch to a *store* partitioned by batch
  id and bucket (a replayed batch overwrites its own partition), then
  recompute the touched buckets from the store;
* jobs that need only the latest capture of each URL (latest captures,
  the crawl's read pages, season profiles) add the batch's newer rows to a
  table from which readers take the latest row per URL;
* either way only touched buckets change, and every step is idempotent
  under replay.

Progress lives in the stream's checkpoint folder, so a restarted stream
neither loses nor repeats input.
"""
