"""Structured Streaming jobs over Parquet files arriving in `<source>/<table>.parquet/`.

Each job stores its output tables and checkpoint in `target` and resumes from there. By default,
it processes the available data, stops and returns its result. Given a trigger interval `every`,
such as "1 minute", it runs until stopped. No job sets a watermark, because late data must never
be dropped. Jobs that also need the stored tables can stream from a separate directory, `feeds`.
"""
