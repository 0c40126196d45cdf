"""Command-line entry for the batch jobs, for ``spark-submit`` or ``python -m outlierlab``.

    python -m outlierlab score-spec   --input DIR --spec NAME --output PATH [--pairing anchored] [--files PATH]
    python -m outlierlab score-all    --input DIR --output PATH
    python -m outlierlab quarantine   --input DIR --output PATH
    python -m outlierlab landing-quarantine --input DIR --output PATH
    python -m outlierlab draft-schemas --input DIR --output PATH
    python -m outlierlab draft-scores  --input DIR --output PATH

``DIR`` is a folder of Parquet tables (``<DIR>/<table>.parquet``) holding the tables the
job reads, including the ``dataset_specs`` catalog for the scoring jobs. The session
comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are set on the ``spark-submit`` command line as usual; the web
UI is off unless ``spark.ui.enabled`` is given there.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from outlierlab.plans.detect import run_all_specs, run_spec_job
from outlierlab.plans.landing import write_draft_schema_catalog, write_draft_spec_scores, write_line_quarantine
from outlierlab.plans.transactions import write_quarantine


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="outlierlab", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("score-spec", "score-all", "quarantine", "landing-quarantine", "draft-schemas", "draft-scores"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder of Parquet tables")
        p.add_argument("--output", required=True, help="where to write the result")
        p.add_argument("--mode", default="overwrite", help="save mode of the output")
        if name == "score-spec":
            p.add_argument("--spec", required=True, help="spec name in the dataset_specs table")
            p.add_argument("--pairing", default="consecutive", choices=["consecutive", "anchored"])
            p.add_argument("--files", help="delimited files to score in place of the spec's table")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    builder = SparkSession.builder.appName(f"outlierlab-{args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # The web UI stays off unless the submit command turns it on.
        builder = builder.config("spark.ui.enabled", "false")
    # Times in the data are wall-clock values; UTC has no hours that are skipped or repeated.
    spark = builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    try:
        if args.job == "score-spec":
            report = run_spec_job(spark, args.spec, args.input, args.output, args.pairing, args.mode, args.files)
            print(f"{report.spec_name}: {report.rows_before} rows, {report.rows_after} pass the rules -> {report.output}")
        elif args.job == "score-all":
            run_all_specs(spark, args.input, args.output, args.mode)
        elif args.job == "quarantine":
            write_quarantine(spark, args.input, args.output, args.mode)
        elif args.job == "landing-quarantine":
            write_line_quarantine(spark, args.input, args.output, args.mode)
        elif args.job == "draft-scores":
            write_draft_spec_scores(spark, args.input, args.output, args.mode)
        else:
            write_draft_schema_catalog(spark, args.input, args.output, args.mode)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
