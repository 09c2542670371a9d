"""Command line: run one job over a folder of landed tables.

    python -m quoteflow history_batch /data/landed --out /shared/history --show 20

Jobs that write tables put them under ``--out`` (or under the session's
``spark.checkpoint.dir``/warehouse folder when omitted) and print what they
wrote; view jobs print their rows.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from quoteflow.plans import archive_jobs, history_jobs, log_jobs
from quoteflow.session import build_session
from quoteflow.streaming import jobs as stream_jobs

MODULES = (log_jobs, history_jobs, archive_jobs, stream_jobs)


def available_jobs() -> dict:
    """Job name -> function, for every public job taking (spark, data_dir, ...)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="quoteflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding feed_log.parquet, api_responses.parquet, ...")
    parser.add_argument("--out", help="output folder for jobs that write tables")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.data_dir, **kwargs)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
