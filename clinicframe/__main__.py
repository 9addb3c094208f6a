"""Run one report and write it as Parquet.

    python -m clinicframe <report> <warehouse_dir> <output_dir> [--master local[*]]
    python -m clinicframe --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinicframe import jobs


def report_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "run_appointment_ingest")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clinicframe", description="Run a clinic report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("warehouse_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when no cluster session is configured")
    parser.add_argument("--list", action="store_true", help="list the available reports")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return 0
    if args.report not in report_names() or not args.warehouse_dir or not args.output_dir:
        parser.error("give a report from --list, the warehouse folder and an output folder")
    from clinicframe.session import build_session

    spark = build_session(master=args.master) if args.master else build_session()
    df = getattr(jobs, args.report)(spark, args.warehouse_dir)
    df.write.parquet(args.output_dir)
    print(f"{args.report}: wrote {args.output_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
