"""Command-line entry point of a load run, for ``spark-submit``.

    spark-submit --py-files wardline.zip wardline/cli.py \\
        --patients-csv s3://landing/patients --treatments-csv s3://landing/treatments \\
        --analysis-csv s3://landing/analysis --target-db s3://warehouse/hospital \\
        --run-ts 2025-03-01T00:00:00Z

``--input-dir`` takes a folder of Parquet tables in place of the three CSV locations.

Loads patients, treatments and outcome records in that order into the stored tables of the
target database folder, stopping at the first table whose key checks fail.  Prints one line per
table attempted and exits with status 1 when a table was refused.  Rerunning the same command
after a crash or a kill ends with the same stored tables as one uninterrupted run.
"""

from __future__ import annotations

import argparse
import json
import sys

from wardline.plans import loads
from wardline.session import build_session, resolve_run_ts
from wardline.sources import store, tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__.splitlines()[0])
    parser.add_argument("--input-dir", help="folder of Parquet tables patients, treatments and hospital_analysis")
    for name in ("patients", "treatments", "analysis"):
        parser.add_argument(f"--{name}-csv", help=f"folder of landing CSV files of {name}")
    parser.add_argument("--target-db", required=True, help="folder of the stored tables")
    parser.add_argument("--run-ts", default=None, help="run timestamp (ISO 8601); default: now")
    parser.add_argument("--history-dir", default=None, help="run history table; default: <target-db>/_run_history")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--min-rows", type=int, default=0, help="refuse an input with fewer rows")
    parser.add_argument("--contracts-dir", help="folder holding column_contracts; refuse NULLs in REQUIRED columns")
    args = parser.parse_args(argv)
    csv = {"patients": args.patients_csv, "treatments": args.treatments_csv, "hospital_analysis": args.analysis_csv}
    if bool(args.input_dir) == any(csv.values()) or any(csv.values()) != all(csv.values()):
        parser.error("give either --input-dir or all three CSV locations")

    spark = build_session(args.master, app_name="wardline-load")
    run_ts = resolve_run_ts(spark, args.run_ts)
    source = args.input_dir or loads.csv_source(spark, csv)
    contracts = tables.column_contracts(spark, args.contracts_dir) if args.contracts_dir else None
    results = loads.run_loads(spark, source, args.target_db, run_ts, contracts, min_rows=args.min_rows)
    store.append(loads.history_rows(spark, results, run_ts), args.history_dir or f"{args.target_db}/_run_history")
    for step, r in enumerate(results, start=1):
        print(json.dumps({"dataset": r.dataset, "step": step, "rows_read": r.rows_read, "blocking_violations": r.blocking_violations, "written": r.written}))
    return 0 if all(r.written for r in results) else 1


if __name__ == "__main__":
    sys.exit(main())
