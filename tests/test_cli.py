"""The command-line runner."""

from __future__ import annotations

import tempfile

from newsbeat.cli import available_jobs, main
from tests.conftest import data_dir


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("keyword_volume_daily", "enrich_messages", "train_topic_model", "enrich_stream",
                 "ingest_stream", "index_labels", "fetch_news", "key_sessions"):
        assert name in jobs, name


def test_runs_a_job_into_parquet(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/volume"
    main(["partition_summary", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
