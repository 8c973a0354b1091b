"""The JDBC result sink against an in-memory Derby database inside the test's own JVM."""

from __future__ import annotations

import json
import uuid

from newsbeat.plans import enrich_jobs
from newsbeat.sinks.results import write_jdbc
from tests.conftest import data_dir


def test_results_append_over_jdbc_and_read_back(spark):
    url = f"jdbc:derby:memory:results{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = enrich_jobs.enriched(spark, data_dir("sf0.001"))
    write_jdbc(rows, url, "RESULTS", props, keywords_as_json=True, num_partitions=2)
    write_jdbc(rows.limit(5), url, "RESULTS", props, keywords_as_json=True)
    back = spark.read.jdbc(url, "RESULTS", properties=props)
    assert back.count() == rows.count() + 5
    want = {r.id: list(r.keywords) for r in rows.collect()}
    got = {r.id: json.loads(r.keywords) for r in back.collect()}
    assert got == want
