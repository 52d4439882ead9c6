"""Command line: run one job over a folder of tables and show or write its result.

    python -m callsight list
    python -m callsight trending_topics /data/transcripts --param days=180 --show 20
    python -m callsight heatmap_view /data/transcripts --param level=vgi_sector_2 --output /out/heatmap --format json
"""

from __future__ import annotations

import argparse
import inspect
import json

from callsight.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callsight", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for every table")
    parser.add_argument("--param", action="append", default=[], help="key=value (JSON values allowed)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result to this new folder instead of printing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master (omit on a cluster)")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(_job_names()))
        return
    if args.job not in _job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")

    from callsight.session import build_session

    spark = build_session(args.master)
    params = dict(p.split("=", 1) for p in args.param)
    df = getattr(jobs, args.job)(spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
