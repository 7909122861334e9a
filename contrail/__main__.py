"""Run one query from the command line.

    python -m contrail <module>.<query> <tables_dir> [--out PATH] [--master URL]

``<module>.<query>`` names a function in :mod:`contrail.plans`, for example
``flights.top_carriers_by_origin`` or ``stream_jobs.origin_carrier_board_job``.
Without ``--out`` the first rows are shown; with it the result is written as
parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from contrail.config import build_session


def resolve(name: str):
    module, _, query = name.rpartition(".")
    if not module or not query:
        raise SystemExit(f"expected <module>.<query>, got {name!r}")
    return getattr(importlib.import_module(f"contrail.plans.{module}"), query)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m contrail")
    parser.add_argument("query", help="<module>.<query> in contrail.plans")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as parquet to this new path")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: cluster's")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    query = resolve(args.query)
    spark = build_session(master=args.master, app_name=f"contrail {args.query}")
    result = query(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
