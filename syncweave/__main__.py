"""Run one job from the command line.

    python -m syncweave JOB FOLDER [--param NAME=VALUE ...] [--output PATH] [--master URL]

FOLDER holds the input tables as ``<table>.parquet``.  Parameters are passed
to the job as text (times as ISO-8601).  With ``--output`` the result is
written as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from syncweave.jobs import api_sync, control, owners, pages, records, repairs, runs, streams, targets, xref
from syncweave.session import build_session

MODULES = (records, targets, xref, owners, repairs, control, pages, api_sync, runs, streams)


def available_jobs() -> dict:
    """Every job: functions of the job modules taking (spark, folder) and
    optional parameters, and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "folder"]
            defaults_only = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and defaults_only and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def _typed(fn, name: str, value: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    return value


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m syncweave", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fn = jobs[args.job]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _typed(fn, key, value)
    spark = build_session(args.master, f"syncweave-{args.job}")
    result = fn(spark, args.folder, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
