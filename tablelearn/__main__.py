"""Run one job from the command line (or with spark-submit).

    python -m tablelearn list
    python -m tablelearn sessions.session_source_profile /data/tables [--out /data/out/profile] [--show 20]

A job is ``<module>.<function>`` under ``tablelearn.plans`` taking (spark, folder).  With ``--out`` the result is written as Parquet (replacing what
is there); otherwise the first rows are printed.  The session comes from
``SparkSession.builder``, so cluster settings (master, ``spark.checkpoint.dir``, …)
come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

PACKAGES = ["tablelearn.plans"]


def jobs() -> dict[str, object]:
    """The jobs of the plan modules: functions named for their table family taking (spark, folder)."""
    found = {}
    for pkg_name in PACKAGES:
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{pkg_name}.{info.name}")
            family = {info.name, info.name.rstrip("s")}
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ != module.__name__ or name.split("_")[0] not in family or "_" not in name:
                    continue
                params = list(inspect.signature(fn).parameters.values())
                rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "folder"] and rest_default:
                    found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablelearn", description="Run one tablelearn job.")
    parser.add_argument("job", help="<module>.<function>, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablelearn {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
