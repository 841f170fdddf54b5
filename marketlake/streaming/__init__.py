"""Structured Streaming jobs.

Each job takes ``(spark, source, target, every)``. Without ``every`` it processes all available data
and returns its table; with a trigger interval such as ``"1 minute"`` it keeps running. Checkpoints
are stored in the target lake, so rerunning a job with the same target resumes where it stopped.

No job sets a watermark, because rows can arrive weeks or months late and must still be processed.
"""
