"""Run one job from the command line.

    python -m arbora list
    python -m arbora subscribers.rate_subscribers /data/tables --show 20
    python -m arbora parcels.sales_with_properties /data/tables --write /shared/out/joined

A job is ``<module>.<function>`` of ``arbora.plans`` (or ``streaming.<function>``
for ``arbora.streaming.jobs``); it receives the session and the folder holding
``<table>.parquet`` files. The session comes from the environment
(``spark-submit`` settings); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys

PLAN_MODULES = ("documents", "parcels", "parts", "ratings", "runs", "subscribers", "svm")


def _resolve(name: str):
    module_name, _, function = name.partition(".")
    if module_name == "streaming":
        module = importlib.import_module("arbora.streaming.jobs")
    elif module_name in PLAN_MODULES:
        module = importlib.import_module(f"arbora.plans.{module_name}")
    else:
        raise SystemExit(f"unknown job module {module_name!r}; see `python -m arbora list`")
    job = getattr(module, function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; see `python -m arbora list`")
    return job


def _jobs() -> list[str]:
    out = []
    for module_name in (*PLAN_MODULES, "streaming"):
        path = "arbora.streaming.jobs" if module_name == "streaming" else f"arbora.plans.{module_name}"
        module = importlib.import_module(path)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if fn.__module__ == path and not fname.startswith("_") and params[:2] == ["spark", "folder"] and returns_frame:
                out.append(f"{module_name}.{fname}")
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m arbora", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="write the full result as parquet to this new folder instead")
    args = parser.parse_args(argv)
    # Jobs report metrics, and where they write, through the log.
    logging.basicConfig(level=logging.WARNING, format="%(message)s")
    logging.getLogger("arbora").setLevel(logging.INFO)
    if args.job == "list":
        print("\n".join(_jobs()))
        return 0
    if not args.folder:
        parser.error("a table folder is required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"arbora {args.job}").getOrCreate()
    result = _resolve(args.job)(spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
