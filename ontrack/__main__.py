"""Command line: run one job over a folder of input tables.

    python -m ontrack list
    python -m ontrack <job> <tables_dir> [--n N] [--show N] [--out PATH]
    python -m ontrack trip <tables_dir> X Y Z DATE
    python -m ontrack lookup <tables_dir> <table> CODE [CODE]
    python -m ontrack ingest <folder> [--out PATH]

``<job>`` is the name of a ``run_<job>`` function in ``ontrack.plans``
(for example ``top_airports`` or ``trip_options``).  The result is printed
(``--show``, default 20 rows) or written as Parquet to ``--out``.  ``--n`` sets
the length of a ranking.  ``trip`` lists the options of one two-leg trip: start,
stopover, end and the month/day/year of the first leg.  ``lookup`` lists one
airport's rows in ``carriers_by_origin`` or ``destinations_by_origin``, or one
route's in ``carriers_by_route``.  ``ingest`` cleans the zip archives below a folder
into a flights table; ``--out`` is then the folder that holds it, its rejected lines
and its reports.  ``--out`` must not exist yet."""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["rankings", "trips", "quality", "distribution", "ingest", "serving",
                "approximate", "prediction", "corrections"]


# Commands that take values after the folder: how many, and which.
COMMANDS = {"trip": ((4,), "X Y Z DATE"), "lookup": ((2, 3), "a table and its one or two codes"),
            "ingest": ((0,), "nothing")}


def jobs() -> dict:
    """All ``run_<name>`` jobs of the plan modules by name."""
    found = {}
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"ontrack.plans.{module}")
        for name in dir(mod):
            if name.startswith("run_"):
                found[name[len("run_"):]] = getattr(mod, name)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run one job."""
    parser = argparse.ArgumentParser(prog="ontrack", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("values", nargs="*", help="what 'trip' and 'lookup' look for")
    parser.add_argument("--n", type=int, help="rows to keep in a ranking")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in [*available, *COMMANDS] or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    counts, wanted = COMMANDS.get(args.job, ((0,), "nothing"))
    if len(args.values) not in counts:
        parser.error(f"{args.job!r} takes {wanted} after the folder")
    if args.n is not None and "n" not in inspect.signature(available.get(args.job, jobs)).parameters:
        parser.error(f"{args.job} has no --n")
    from ontrack.session import build_session, fresh_path
    from ontrack.sources.files import exists
    spark = build_session(args.master)
    if args.out and exists(spark, args.out):
        parser.error(f"{args.out} exists")
    if args.job == "ingest":
        from ontrack.plans.ingest import ingest_archives
        from ontrack.sources.archives import list_archives
        run = ingest_archives(spark, list_archives(spark, args.tables_dir),
                              args.out or fresh_path(spark, "ingest"))
        print(run.flights_path)
        run.read_flights().show(args.show, truncate=False)
        return 0
    if args.job == "trip":
        from ontrack.plans.trips import stored_flights, trip_options_for_arguments
        result = trip_options_for_arguments(stored_flights(spark, args.tables_dir), *args.values)
    elif args.job == "lookup":
        from ontrack.plans.serving import lookup_codes
        result = lookup_codes(spark, args.tables_dir, *args.values)
    else:
        options = {} if args.n is None else {"n": args.n}
        result = available[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
