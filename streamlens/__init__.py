"""Web access-log and short-post analytics on Apache Spark, as batch and Structured Streaming jobs.

``streamlens.jobs`` holds the batch jobs, ``streamlens.streaming.jobs`` their live
forms, and ``streamlens.cli`` runs any of them as a stand-alone application.
"""

__version__ = "0.1.0"
