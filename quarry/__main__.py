"""Command line: list the analyses and run one over a folder of tables.

    python -m quarry list
    python -m quarry run city_count --root /data/tables --show 20
    python -m quarry run top_renters --root /data/tables --param k=5 --out /data/out/top

``--out`` writes the result as Parquet to a folder that must not exist yet.
Spark settings come from the usual configuration (``spark-defaults.conf``,
``spark-submit --conf``); ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.plans import casts, housing, population, rentals, stories

MODULES = (population, stories, housing, rentals, casts)


def analyses() -> dict:
    """Every ``<name>_job(spark, root, ...)`` function of the analysis modules
    (ingest jobs that take a file path instead of a table folder are run from
    Python)."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.endswith("_job") and callable(fn):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[attr[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def describe(name: str, job) -> str:
    """First docstring line of the job, or of the analysis it runs."""
    module = sys.modules[job.__module__]
    for fn in (job, getattr(module, name, None)):
        doc = (getattr(fn, "__doc__", None) or "").strip()
        if doc:
            return " ".join(doc.split("\n\n")[0].split())
    return ""


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param expects key=value, got {pair!r}")
        params[key] = _value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="key=value argument")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[*]")
    args = parser.parse_args(argv)

    jobs = analyses()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {describe(name, fn)}")
        return 0
    if args.name not in jobs:
        raise SystemExit(f"unknown analysis {args.name!r}; see `python -m quarry list`")
    from quarry.session import build_session
    spark = build_session(master=args.master, app_name=f"quarry {args.name}")
    result = jobs[args.name](spark, args.root, **parse_params(args.param))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
