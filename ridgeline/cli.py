"""Command line for the two jobs: ``python -m ridgeline train|score ...``.

Inputs are Parquet folders or files, or CSV files (``--csv``) read with the
library's CSV reader (header, missing-value tokens, type inference, file order).
Training writes the complete model state under ``--model`` and prints the report
as JSON; scoring reads the newest complete state there and writes predictions as
a CSV folder headed ``row_id,prediction``, or in the original single-file layout.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession


def _read(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    if csv:
        from ridgeline.sources.csv_files import read_csv

        return read_csv(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridgeline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="fit the price model and save its state")
    train.add_argument("--input", required=True)
    train.add_argument("--model", required=True)
    train.add_argument("--csv", action="store_true", help="the input is CSV files")
    train.add_argument("--alpha", type=float, default=506.0)
    score = sub.add_parser("score", help="score listings with the saved model")
    score.add_argument("--input", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--output", required=True)
    score.add_argument("--csv", action="store_true", help="the input is CSV files")
    score.add_argument("--layout", choices=["folder", "original"], default="folder")
    args = parser.parse_args(argv)

    from ridgeline.plans.jobs import score_job, train_job
    from ridgeline.sources.model_store import load_model
    from ridgeline.sources.predictions import write_original_layout
    from ridgeline.spec import ListingSpec

    spark = SparkSession.builder.appName(f"ridgeline-{args.command}").getOrCreate()
    rows = _read(spark, args.input, args.csv)
    if args.command == "train":
        spec = ListingSpec.for_table(rows, alpha=args.alpha)
        result = train_job(spark, rows, args.model, spec, keep_staged=False)
        print(json.dumps(result.report))
    elif args.layout == "original":
        model = load_model(spark, args.model)
        write_original_layout(model.score(rows), args.output, key=model.spec.key)
    else:
        print(score_job(spark, rows, args.model, args.output))  # the folder that other tools read
    return 0


if __name__ == "__main__":
    sys.exit(main())
