"""Command line: run one named query over a tables folder and print or save it.

    python -m hirescope <query> <tables_dir> [--show N] [--out PATH] [--master URL]
    python -m hirescope top_skills_in_country <tables_dir> --country us --limit 5
    python -m hirescope query_tables_in_sql <tables_dir> --sql "SELECT count(*) FROM skills WHERE name = :n" --set n=Go
    python -m hirescope --list

The exit code is 1 when drift_check raises an alert, and 2 for wrong arguments.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from hirescope.plans.catalog import QUERIES
from hirescope.session import build_session
from hirescope.sources.published import READ_PUBLISHED_CONF

# Options and the query parameters that they set.
PARAMETERS = {"country": ("country",), "skill": ("skill", "skill_names"), "limit": ("k", "n"), "force": ("force",),
              "sql": ("statement",), "set": ("parameters",)}


def query_arguments(query: Callable, options: argparse.Namespace) -> dict:
    """The given options as arguments of ``query``; ValueError for one that it does not take."""
    accepted, arguments = inspect.signature(query).parameters, {}
    for option, names in PARAMETERS.items():
        value = getattr(options, option)
        if value is None:
            continue
        name = next((n for n in names if n in accepted), None)
        if name is None or name == "skill" and len(value) > 1:
            raise ValueError(f"this query does not take --{option}" + (" more than once" if name else ""))
        arguments[name] = value[0] if name == "skill" else dict(value) if option == "set" else value
    return arguments


def named_value(text: str) -> tuple[str, str]:
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirescope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the full result as Parquet to this new path instead of printing")
    parser.add_argument("--country", help="market code, for queries about one market")
    parser.add_argument("--skill", action="append", help="skill name; several for matching_jobs")
    parser.add_argument("--limit", type=int, help="number of rows of a ranking")
    parser.add_argument("--sql", help="statement for query_tables_in_sql, with parameters as :name")
    parser.add_argument("--set", action="append", metavar="NAME=VALUE", type=named_value, help="value of a SQL parameter")
    parser.add_argument("--force", action="store_true", default=None, help="retrain even without a drift alert")
    parser.add_argument("--published", action="store_true",
                        help="also read what earlier jobs loaded, linked, logged and trained")
    parser.add_argument("--master", default=None,
                        help="Spark master (default: the launcher's, or local[*] when run directly)")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in QUERIES.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.query or not args.tables_dir:
        parser.error("query and tables_dir are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; see --list")
    try:
        arguments = query_arguments(QUERIES[args.query], args)
    except ValueError as e:
        parser.error(str(e))
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          extra={READ_PUBLISHED_CONF: str(args.published).lower()})
    try:
        df = QUERIES[args.query](spark, args.tables_dir, **arguments)
    except ValueError as e:
        parser.error(str(e))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return int(args.query == "drift_check" and not df.filter("alert_triggered").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
