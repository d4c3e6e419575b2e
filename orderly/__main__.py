"""Command line: ``python -m orderly JOB BASE_DIR OUT_DIR`` runs one job end to end
(see :mod:`orderly.plans.jobs`) and prints its row and reject counts as JSON."""

from __future__ import annotations

import argparse
import json

from orderly.plans.jobs import JOBS, run
from orderly.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="orderly", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", help="folder for the result and quarantine tables")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args()
    spark = build_session()
    print(json.dumps(run(spark, args.job, args.base_dir, args.out_dir, args.mode)))


if __name__ == "__main__":
    main()
