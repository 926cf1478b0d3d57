"""Command line: list the jobs, or run one over a data folder.

    python -m statframe list
    python -m statframe run line_count_report /data/tables --show 20
    python -m statframe run run_chains /data/tables --output /data/out/draws

``--output`` writes the job's result as Parquet (refusing an existing path);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from statframe.plans import chain_jobs, draw_jobs, export_jobs, matrix_jobs, model_jobs, rate_jobs
from statframe.plans import text_jobs, trial_jobs, vector_jobs
from statframe.session import build_session
from statframe.streaming import jobs as stream_jobs

MODULES = [text_jobs, trial_jobs, draw_jobs, chain_jobs, export_jobs, vector_jobs, matrix_jobs,
           model_jobs, rate_jobs, stream_jobs]


def jobs() -> dict:
    """Every public job taking (spark, data_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="statframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
