"""Command-line entry for the package's jobs, for use with ``spark-submit``.

    spark-submit --py-files retailspark.zip -m retailspark <job> --tables DIR --out DIR [--run-date YYYY-MM-DD]

Jobs: ``clean`` (cleaning ETL with staging, warehouse and external tables),
``daily-load`` (restartable per-landing-day load), ``segment`` (daily
segmentation run), ``baskets`` (market-basket rules), ``demand`` (daily
demand features), ``catalog`` (product records as JSON lines).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from retailspark.plans import basket, catalog, cleaning, demand, landing, segments
from retailspark.session import build_session
from retailspark.sources.tables import read_invoice_lines, read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="retailspark")
    parser.add_argument("job", choices=["clean", "daily-load", "segment", "baskets", "demand", "catalog"])
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", required=True, help="output folder on shared storage")
    parser.add_argument("--run-date", default=None, help="run date (YYYY-MM-DD) of the segmentation job")
    parser.add_argument("--force-train", action="store_true", help="retrain the segment classifier")
    args = parser.parse_args(argv)
    spark = build_session(f"retailspark-{args.job}")
    if args.job == "clean":
        _, count = landing.clean_and_publish(read_invoice_lines(spark, args.tables), os.path.join(args.out, "staging"),
                                             "invoice_lines_clean", os.path.join(args.out, "warehouse"))
        print(f"invoice_lines_clean rows: {count}")
    elif args.job == "daily-load":
        landing.daily_landing_load(read_invoice_lines(spark, args.tables), args.out)
    elif args.job == "segment":
        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else dt.date.today()
        segments.publish_and_segment(cleaning.cleaned_lines(spark, args.tables), args.out, run_date, args.force_train)
    elif args.job == "baskets":
        basket.basket_analysis_job(spark, args.tables, args.out)
    elif args.job == "demand":
        demand.demand_features_job(spark, args.tables, args.out)
    elif args.job == "catalog":
        catalog.product_catalog(read_table(spark, args.tables, "stored_pages"),
                                read_table(spark, args.tables, "shop_responses"), args.out)
    spark.stop()


if __name__ == "__main__":
    main()
