"""Command line: run an ingest or a report job.

    python -m adpulse ingest SOURCE TARGET [--partitioned]
    python -m adpulse report NAME DATA_DIR [--show N] [--output PATH]

``report`` runs any job of ``adpulse.plans`` that takes ``(spark, data_dir)``,
for example ``area_kpi_report`` or ``device_identity_groups``; ``--output``
writes its result as a new Parquet folder.  Session settings come from
``adpulse.session.recommended_conf`` and can be overridden with
``spark-submit --conf``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

_PLAN_MODULES = [
    "reports", "analysis", "devices", "dictionary_jobs", "flags", "quality", "sql", "tags",
    "models", "ingest", "building_blocks",
]


def _find_job(name: str):
    for module in _PLAN_MODULES:
        job = getattr(importlib.import_module(f"adpulse.plans.{module}"), name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r} in adpulse.plans")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="delivered log files to the typed Parquet log")
    ing.add_argument("source")
    ing.add_argument("target")
    ing.add_argument("--partitioned", action="store_true", help="write province/city folders")
    rep = sub.add_parser("report", help="run a job over a folder of input tables")
    rep.add_argument("name")
    rep.add_argument("data_dir")
    rep.add_argument("--show", type=int, default=20)
    rep.add_argument("--output")
    args = parser.parse_args(argv)

    from adpulse.session import build_session

    spark = build_session(f"adpulse-{args.command}")
    if args.command == "ingest":
        from adpulse.plans import ingest

        run = ingest.run_ingest_partitioned if args.partitioned else ingest.run_ingest
        print(run(spark, args.source, args.target).count(), "rows stored")
        return 0
    result = _find_job(args.name)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
