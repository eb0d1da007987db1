"""Run one job from the command line.

    python -m ledgerline JOB DATA_DIR [--as-of YYYY-MM-DD] [--numbers N ...] [--out PATH] [--show N]

``--numbers`` names the invoices of jobs that work on given ones, such as
``invoice_export``. Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``python -m ledgerline --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline.plans import (
    billing_jobs,
    bookkeeping_jobs,
    document_jobs,
    ingest_jobs,
    ledger_jobs,
    outlook_jobs,
    receivables_jobs,
    revenue_jobs,
    statement_jobs,
    stream_jobs,
)
from ledgerline.session import build_session

MODULES = [ledger_jobs, revenue_jobs, receivables_jobs, billing_jobs, document_jobs, statement_jobs,
           outlook_jobs, ingest_jobs, stream_jobs, bookkeeping_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one ledger job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--numbers", type=int, nargs="+")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    fn = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    if args.numbers:
        if "numbers" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} does not take invoice numbers")
        kwargs["numbers"] = args.numbers
    spark = build_session()
    df = fn(spark, args.data_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
