"""Spark jobs for curating, measuring and scoring multilingual speech corpora.

``vaani.plans`` holds the named jobs, each a function of (spark, corpus
root); ``vaani.operators`` the DataFrame transforms they are built from;
``vaani.sources`` readers and writers; ``vaani.functions`` column
expressions and the per-clip helpers that run inside Arrow batches;
``vaani.streaming`` the streaming and incremental jobs.
"""

__version__ = "0.1.0"
