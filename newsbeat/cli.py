"""Run one job from the command line and write its result as Parquet.

    python -m newsbeat.cli keyword_volume_daily hdfs:///landing/2026-12 hdfs:///reports/volume \
        --checkpoint-dir hdfs:///shared/newsbeat

Every function of ``newsbeat.plans`` and ``newsbeat.streaming.jobs`` that
takes (spark, data_dir) and returns a DataFrame can be named.
"""

from __future__ import annotations

import argparse
import inspect

from newsbeat.plans import corpus_jobs, enrich_jobs, ingest_jobs, message_jobs
from newsbeat.session import build_session
from newsbeat.streaming import jobs as stream_jobs

MODULES = (corpus_jobs, enrich_jobs, ingest_jobs, message_jobs, stream_jobs)


def available_jobs() -> dict:
    """Public functions whose required parameters are exactly (spark, data_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("output", help="Parquet folder for the result (overwritten)")
    parser.add_argument("--checkpoint-dir", help="shared folder, when the session has none")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"newsbeat-{args.job}", extra=extra)
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
