"""newsbeat: news and video-comment text analytics on Apache Spark.

The package turns archived API responses into keyword-keyed messages, trains a
TF-IDF topic classifier on a folder-per-label corpus, and enriches message
records with sentiment, topic category and top keywords, in batch or as a
Structured Streaming job.  Every operator is a DataFrame -> DataFrame or
Column -> Column function, so Catalyst plans the work end to end.
"""

__version__ = "0.1.0"
