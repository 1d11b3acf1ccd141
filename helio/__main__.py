"""Run one warehouse job from the command line.

    python -m helio daily_summary /data/raw --show 20
    python -m helio solar_daily /data/raw --param region=QSV --param start=2026-02-01 --out /reports/daily
    python -m helio build_warehouse /data/raw --param out_dir=/warehouse/solar --show 7

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from helio import jobs
from helio.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in ("model", "feeds", "warehouse_frames")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m helio", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("raw_dir", help="folder holding the five raw Parquet tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"helio-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.raw_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
