"""Run one query from the command line.

    python -m postpulse QUERY TABLES_FOLDER [--out FOLDER] [--format parquet|avro|json]
                        [--master URL] [--checkpoint-dir SHARED_FOLDER]

The result is written to ``--out`` (replacing it) or, without it, its first rows
are shown. ``python -m postpulse --list`` prints the available queries.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import filter_queries, jobs, score_queries, stream_queries
from .session import build_session
from .sources.sinks import file_format

MODULES = (filter_queries, score_queries, jobs, stream_queries)


def available() -> dict:
    """Public (spark, tables_folder) functions of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding raw_posts.parquet, scored_posts.parquet, ...")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    df = queries[args.query](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").format(file_format(args.format)).save(args.out)
    else:
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
