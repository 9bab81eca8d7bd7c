"""Command line: ``python -m starloom refresh SOURCE_DIR MART_ROOT`` rebuilds and
publishes the mart; ``update`` carries the published one on instead; ``python -m starloom run JOB SOURCE_DIR OUT_DIR`` writes one
job's result as Parquet."""

from __future__ import annotations

import argparse

from starloom.plans import changes, history, loads, merchandising, placeholders, profiling, quality, refresh, reports
from starloom.plans.quality import refresh_mart

MODULES = (loads, history, changes, quality, refresh, placeholders, profiling, reports, merchandising)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    for command, text in (("refresh", "rebuild the mart and publish it if every check passes"),
                          ("update", "add what is new to the published mart, keeping its keys and history")):
        r = sub.add_parser(command, help=text)
        r.add_argument("source_dir")
        r.add_argument("mart_root")
    j = sub.add_parser("run", help="run one job and write its result")
    j.add_argument("job")
    j.add_argument("source_dir")
    j.add_argument("out_dir")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("starloom").getOrCreate()
    if args.command in ("refresh", "update"):
        if args.command == "refresh":
            gate = refresh_mart(spark, args.source_dir, args.mart_root)
        else:
            gate, _ = refresh.update_mart(spark, args.source_dir, args.mart_root)
        gate.show(truncate=False)
        if not gate.where("not passed").isEmpty():
            raise SystemExit("the mart failed its checks and was not published")
    else:
        find_job(args.job)(spark, args.source_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
