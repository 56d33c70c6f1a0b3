"""Jobs composed from operators: sinks, end-to-end runs, reports, backfills and runnable jobs."""
