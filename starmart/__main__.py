"""Run one job from the command line.

    python -m starmart <job> <raw_root> [--out PATH] [--format parquet|csv|show]

The refreshes (``gold_refresh``, ``sales_export_refresh``, ``refresh_from_csv``) take
``--warehouse PATH`` and write every layer there; ``refresh_from_csv`` reads the sales
export from ``--csv PATH``. ``sales_history`` keeps its versions in ``--history PATH``. Other jobs write their result to ``--out`` (replacing
it) or print the first rows with ``--format show``.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session


def available_jobs() -> dict:
    names = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "").startswith("pyspark"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] in (["spark", "root"],):
            names[name] = fn
    return names


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("raw_root", help="folder holding <table>.parquet raw inputs")
    parser.add_argument("--out", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--warehouse", help="refreshes: folder of the layered tables")
    parser.add_argument("--csv", help="refresh_from_csv: folder of the sales export's CSV files")
    parser.add_argument("--history", help="sales_history: folder of the stored versions")
    parser.add_argument("--master", help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"starmart-{args.job}", master=args.master)
    folders = {"warehouse_root": args.warehouse, "csv_path": args.csv, "history_root": args.history}
    accepted = inspect.signature(registry[args.job]).parameters
    given = {name: path for name, path in folders.items() if path}
    if unknown := given.keys() - accepted.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = registry[args.job](spark, args.raw_root, **given)
    if args.format == "show" or not args.out:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
