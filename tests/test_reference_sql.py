"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from postpulse.plans import filter_queries, jobs, score_queries, stream_queries
from postpulse.plans.reference_sql import REFERENCE_SQL
from tests.support import assert_same_rows, duck, duck_frame, spark_frame

# Queries whose function name differs from the query name.
RENAMED = {"write_dead_letters": jobs.write_dead_letters_query, "observe_flow": jobs.observe_accepted_flow}
# Outputs of millions of rows at the larger folders are compared on the smallest one only.
LARGE = {"score_snapshots", "stream_score_snapshots_by_minute", "write_score_snapshots", "ingest_rate"}


def _query(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in (filter_queries, score_queries, jobs, stream_queries):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


CASES = [(folder, name) for name in sorted(REFERENCE_SQL) for folder in ("sf0.001", "odd")
         if not (name in LARGE and folder != "sf0.001")]


@pytest.mark.parametrize("folder,name", CASES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    got = spark_frame(_query(name)(spark, base))
    want = duck_frame(duck(base), REFERENCE_SQL[name])
    assert_same_rows(got, want, name)
