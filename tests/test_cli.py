"""The command-line runner finds every query and writes a result."""

import os

from postpulse.__main__ import available, main
from postpulse.session import new_run_dir


def test_lists_queries():
    names = available()
    for name in ["author_gate", "dashboard", "filter_posts_stream", "author_scores_batch", "score_documents"]:
        assert name in names


def test_writes_a_result(spark, data_root):
    out = new_run_dir(spark, "cli-out") + "/result"
    main(["author_totals", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
