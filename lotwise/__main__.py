"""Command line: run a nightly job or write one report.

    python -m lotwise extract RAW_DIR SNAPSHOT_ROOT
    python -m lotwise segment RAW_DIR CLUSTER_ROOT
    python -m lotwise registers RAW_DIR REGISTERS_ROOT
    python -m lotwise stage SNAPSHOT_ROOT REGISTERS_ROOT CLUSTER_ROOT STAGING_ROOT [--as-of DATE]
    python -m lotwise build SNAPSHOT_ROOT CLUSTER_ROOT MARTS_ROOT [--as-of DATE]
    python -m lotwise report NAME RAW_DIR OUT_DIR [--as-of DATE]

``spark-submit -m`` style launching works the same; on a cluster the session
comes from ``spark-submit`` and must name ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotwise")
    sub = parser.add_subparsers(dest="command", required=True)
    ex = sub.add_parser("extract", help="land, validate and publish the raw extracts")
    ex.add_argument("raw_dir")
    ex.add_argument("snapshot_root")
    sg = sub.add_parser("segment", help="segment customers and replace the cluster table")
    sg.add_argument("raw_dir")
    sg.add_argument("cluster_root")
    rg = sub.add_parser("registers", help="land, validate and publish the buyer, cancellation, reason and price registers")
    rg.add_argument("raw_dir")
    rg.add_argument("registers_root")
    st = sub.add_parser("stage", help="store the staging results as named tables")
    for root in ("snapshot_root", "registers_root", "cluster_root", "staging_root"):
        st.add_argument(root)
    bd = sub.add_parser("build", help="build and publish the marts")
    bd.add_argument("snapshot_root")
    bd.add_argument("cluster_root")
    bd.add_argument("marts_root")
    rp = sub.add_parser("report", help="write one model or report as Parquet")
    rp.add_argument("name")
    rp.add_argument("raw_dir")
    rp.add_argument("out_dir")
    for p in (bd, rp, sg, ex, rg, st):
        p.add_argument("--as-of", default=None)
    args = parser.parse_args(argv)

    from lotwise import warehouse
    from lotwise.config import DEFAULT
    from lotwise.plans import jobs

    spark = SparkSession.getActiveSession() or SparkSession.builder.appName("lotwise").getOrCreate()
    settings = DEFAULT.with_as_of(args.as_of)
    if args.command == "extract":
        jobs.nightly_extract(spark, args.raw_dir, args.snapshot_root, settings).show(truncate=False)
    elif args.command == "segment":
        jobs.customer_segmentation(spark, args.raw_dir, args.cluster_root, settings)
    elif args.command == "registers":
        jobs.registers_extract(spark, args.raw_dir, args.registers_root, settings).show(truncate=False)
    elif args.command == "stage":
        roots = (args.snapshot_root, args.registers_root, args.cluster_root, args.staging_root)
        jobs.staging_tables(spark, *roots, settings).show(truncate=False)
    elif args.command == "build":
        jobs.build_warehouse(spark, args.snapshot_root, args.cluster_root, args.marts_root, settings).show()
    else:
        fn = getattr(warehouse, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        fn(spark, args.raw_dir, args.as_of).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
