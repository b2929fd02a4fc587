"""Command line: ``python -m relevo MODE --run-id ID --catalog PATH --data DIR --out DIR``.

MODE is posts (write the posts table and quarantine rejected lines), FPM (mine
pattern files), training (write training sets), predict (tune, refit and write
score files), publish (upsert scores into the store), audit (write review
samples) or histograms (write the score-file histograms).
"""

from __future__ import annotations

import argparse

from relevo.plans.jobs import MODES, run
from relevo.session import build_session
from relevo.sources.catalog import read_catalog


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="relevo")
    parser.add_argument("mode", choices=MODES)
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--catalog", required=True, help="catalog .json file or parquet table")
    parser.add_argument("--data", required=True, help="folder of the input tables, or of text folders z_<id>")
    parser.add_argument("--out", required=True, help="output root")
    parser.add_argument("--stamp", default=None, help="time stamp of a new run's files, yyyyMMdd-HHmmss; now by default")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("relevo-" + args.mode, args.master)
    print(run(spark, args.mode, args.run_id, read_catalog(spark, args.catalog), args.data, args.out, args.stamp))


if __name__ == "__main__":
    main()
