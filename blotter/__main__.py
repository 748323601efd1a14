"""Command line: ``python -m blotter --data DIR --out DIR [--master URL]``.

Runs the whole batch pipeline from the raw tables in ``--data`` (one
``<name>.parquet`` per table) into ``--out``.
"""

from __future__ import annotations

import argparse
import json

from blotter.plans.pipeline import run_pipeline
from blotter.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    parser.add_argument("--data", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", required=True, help="folder for stage, prepared, released and exported tables")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    print(json.dumps(run_pipeline(spark, args.data, args.out), indent=2))


if __name__ == "__main__":
    main()
