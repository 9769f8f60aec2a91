"""Run one named job over a folder of stored tables and save its result.

    spark-submit --py-files streamtally.zip streamtally/__main__.py daily_course_clicks /data/tables /data/out/daily
    python -m streamtally --list

The result is written as Parquet to the output path, which must not exist yet.
Streaming jobs run their stream over the stored records to the end first;
their checkpoints and sink tables go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamtally.plans import batch, streams


def jobs() -> dict:
    """Every job function of the plans modules, by name."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    from streamtally.session import build_session
    spark = build_session(f"streamtally-{args.job}")
    registry[args.job](spark, args.folder).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
