"""Command line: run a lake job or write a report.

    spark-submit lakeward/__main__.py daily   --source /data/export --lake hdfs:///lake [--run-id 2025-12-31]
    spark-submit lakeward/__main__.py bronze  --source /data/export --lake hdfs:///lake
    spark-submit lakeward/__main__.py bronze  --jdbc url=jdbc:postgresql://db/insurance --jdbc user=reader --lake hdfs:///lake
    spark-submit lakeward/__main__.py silver  --lake hdfs:///lake
    spark-submit lakeward/__main__.py quality --source /data/export --lake hdfs:///lake
    spark-submit lakeward/__main__.py report  --source /data/export --name insurer_portfolio --out hdfs:///reports/x

``daily`` and ``bronze`` read an export folder, or a live database whose JDBC options are given one by one; its password
comes from the environment variable ``JDBC_PASSWORD``.  ``silver`` curates the lake's own raw tables, or those of an export
folder.

The session comes from ``spark-submit`` (or a local one when run with plain ``python -m lakeward``);
its ``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession

from lakeward.plans import checks, claims, identity, jobs, profile, reports, temporal
from lakeward.sources.database import JdbcSource
from lakeward.sources.lake import lake_scan

REPORTS = {
    name: getattr(module, name)
    for module, names in (
        (reports, ("top_claimed_properties", "over_insured_policies", "insurer_portfolio", "broker_production",
                   "claims_by_state_month", "loss_ratio_by_insurer", "customer_360", "customers_who_are_brokers",
                   "properties_without_inspection", "customers_without_property", "brokers_without_policy",
                   "history_without_property", "property_furnishing_totals", "latest_inspection_per_property",
                   "active_policies_on_date", "expiring_policies", "policy_details", "claim_severity_by_type_month",
                   "inspection_recency_by_insurer", "renewal_offer_list", "insurer_exposure_by_state")),
        (temporal, ("claims_within_policy_term", "claims_without_cover", "claim_last_inspection",
                    "overlapping_policies", "policy_renewal_gaps", "property_history_timeline", "policy_cover_history",
                    "broker_retention", "claims_after_inspection_gap")),
        (claims, ("claim_frequency_by_year", "claim_loss_allocation", "claim_reserve_by_month", "property_claim_risk")),
        (identity, ("match_persons_by_tax_id", "person_identity_groups")),
        (profile, ("approx_column_profile", "approx_claim_quantiles")),
        (checks, ("check_required_columns", "check_unique_keys", "check_foreign_keys", "check_property_type_domain",
                  "check_text_lengths", "check_declared_types")),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeward", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["daily", "bronze", "silver", "quality", "report"])
    parser.add_argument("--source", help="folder holding <table>.parquet per source table")
    parser.add_argument("--jdbc", action="append", default=[], metavar="OPTION=VALUE", help="read this database instead of a folder")
    parser.add_argument("--tables", nargs="+", help="only these source tables (default: all that its catalog lists)")
    parser.add_argument("--lake", help="lake root (default: a folder under spark.checkpoint.dir)")
    parser.add_argument("--run-id", help="daily run id (default: today, UTC); rerun with the same id to resume")
    parser.add_argument("--as-of", help="valuation date for ages (YYYY-MM-DD); default: today (UTC)")
    parser.add_argument("--name", choices=sorted(REPORTS), help="report to write")
    parser.add_argument("--out", help="where the report is written as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakeward-{args.command}").getOrCreate()
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
    source = args.source
    if args.jdbc:
        options = dict(option.split("=", 1) for option in args.jdbc)
        source = JdbcSource(spark, options | ({"password": os.environ["JDBC_PASSWORD"]} if "JDBC_PASSWORD" in os.environ else {}))
    elif not source and not (args.command == "silver" and args.lake):
        parser.error("name a --source folder or a database (--jdbc)")
    if args.command == "daily":
        out = jobs.daily_lake_refresh(spark, source, args.lake, run_id=args.run_id, as_of=as_of, tables=args.tables)
    elif args.command == "bronze":
        out = jobs.bronze_snapshot_all(spark, source, args.lake, tables=args.tables)
    elif args.command == "silver" and not args.source:
        snaps = jobs.refresh_silver(spark, lambda table: lake_scan(spark, args.lake, "bronze", table), args.lake, as_of)
        out = spark.createDataFrame([(s.table, s.rows) for s in snaps], jobs.COUNTS_SCHEMA)
    elif args.command == "silver":
        out = jobs.silver_refresh_all(spark, args.source, args.lake, as_of=as_of)
    elif args.command == "quality":
        out = checks.data_quality_report(spark, args.source, args.lake)
    else:
        if not args.name or not args.out:
            parser.error("report needs --name and --out")
        REPORTS[args.name](spark, args.source).write.mode("errorifexists").parquet(args.out)
        return
    out.show(100, truncate=False)


if __name__ == "__main__":
    main()
