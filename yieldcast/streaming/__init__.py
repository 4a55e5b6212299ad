"""Streaming jobs that incrementally update an output table as new input files arrive.

Arbitrarily late rows must still be processed, so no watermark can safely expire state. State is
therefore kept in partitioned tables rather than in executor state stores, and each micro-batch
reads only the partitions its rows belong to. A job restarted with the same output directory resumes
from its checkpoint.
"""
