"""Command-line runner: ``python -m carepath <query> <data_dir> [--out PATH] [--show N]``.

Runs one named query or job over the raw tables in ``data_dir``. With
``--out`` the result is written as Parquet there; otherwise up to ``--show``
rows are printed. ``--model PATH`` is where ``serve_trained_model`` saves its model and
``score_with_saved_model`` finds it in a later run. ``run_data_tests`` ends with exit code 1 when a test fails. Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carepath.config import build_session
from carepath.plans import queries


def available() -> list[str]:
    return sorted(name[2:] for name in dir(queries) if name.startswith("q_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carepath", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--model", help="folder of the trained model, kept between runs")
    args = parser.parse_args(argv)
    query = getattr(queries, f"q_{args.query}")
    model = inspect.signature(query).parameters.get("model_path")
    if args.model and not model:
        parser.error(f"{args.query} takes no --model")
    if model and model.default is inspect.Parameter.empty and not args.model:
        parser.error(f"{args.query} needs --model")
    spark = build_session(app_name=f"carepath-{args.query}")
    df = query(spark, args.data_dir, *filter(None, [args.model]))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    if args.query == "run_data_tests" and not df.where("status = 'fail'").isEmpty():
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
