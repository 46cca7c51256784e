"""Plan shape: scoring stays in the JVM, the gate shuffles once, scans read only what they need."""

import os

from postpulse.plans import filter_queries, jobs, score_queries
from postpulse.session import new_run_dir
from postpulse.sources import tables
from postpulse.plans import common


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_no_python_and_no_shuffle(spark, data_root):
    plan = _plan(filter_queries.score_posts(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_gate_has_one_exchange_on_the_author(spark, data_root):
    plan = _plan(filter_queries.author_gate(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange") == 1 and "hashpartitioning(user_id" in plan
    assert "MapInArrow" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(filter_queries.validate_posts(spark, os.path.join(data_root, "sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["MediaEntities", "Place", "HashtagEntities", "Description", "Source"]:
        assert unused not in read_schema


def test_score_job_pushes_filters_to_scan(spark, data_root):
    df = score_queries.average_score_for_days(spark, os.path.join(data_root, "sf0.001"))
    assert "PushedFilters: [IsNotNull(value)" in _plan(df) or "IsNotNull(value" in _plan(df)


def test_filter_job_rerun_writes_same_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    folder = new_run_dir(spark, "filter-rerun")
    raw, lexicon = tables.raw_posts(spark, base), common.lexicon(spark, base)
    out = jobs.run_filter_job(spark, raw, lexicon, folder)
    first = sorted(map(tuple, jobs.read_accepted(spark, out.accepted_posts).collect()))
    dead_first = jobs.read_dead_letters(spark, out.dead_letters).count()
    jobs.run_filter_job(spark, raw, lexicon, folder)
    assert sorted(map(tuple, jobs.read_accepted(spark, out.accepted_posts).collect())) == first
    assert jobs.read_dead_letters(spark, out.dead_letters).count() == dead_first


def test_gate_input_filters_reach_the_scan(spark, data_root):
    plan = filter_queries.author_gate(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Id), IsNotNull(Text), IsNotNull(User.Id), IsNotNull(User.Name)" in plan
