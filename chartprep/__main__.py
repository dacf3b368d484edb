"""Command line: run a job on a folder of input tables, e.g. with spark-submit.

    spark-submit --py-files chartprep.zip -m chartprep strict-load \\
        --tables s3://bucket/landing_tables --table chart_warehouse.cleaned_tracks

Every command reads `raw_tracks`, `export_lines`, `export_files` and `feature_rules`
from the tables folder as it needs them. Jobs that return a report write it as a
table (`--table`) or print a preview.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from chartprep.jobs import audits, dashboards, distributions, forecasts, landing, profiles, reports, steps, tracks, warehouse

REPORTS = {
    "dedup-rows": steps.dedup_rows,
    "count-dirty-streams": steps.count_dirty_streams,
    "audit-key-mode": audits.audit_key_mode,
    "audit-feature-ranges": audits.audit_feature_ranges,
    "violation-counts": audits.violation_counts,
    "rules-audit": audits.rules_driven_audit,
    "cleaning-funnel": audits.cleaning_funnel,
    "strict-rejects": audits.strict_rejects_with_reason,
    "strict-lenient-difference": audits.strict_lenient_difference,
    "key-mode-value-counts": audits.key_mode_value_counts,
    "invalid-release-dates": audits.invalid_release_dates,
    "dirty-stream-values": audits.dirty_stream_values,
    "profile-by-file": audits.profile_by_export_file,
    "profile-shape": profiles.profile_table_shape,
    "profile-summary": profiles.profile_summary,
    "profile-summary-exact": profiles.profile_summary_exact,
    "profile-nulls": profiles.profile_nulls,
    "null-profile-by-stage": profiles.null_profile_by_stage,
    "describe": profiles.describe_numeric,
    "histogram-streams": distributions.histogram_streams,
    "histogram-features": distributions.histogram_features,
    "density-streams": distributions.density_streams,
    "approx-density-streams": distributions.approx_density_streams,
    "box-stats-streams": distributions.box_stats_streams,
    "approx-box-stats-streams": distributions.approx_box_stats_streams,
    "box-outliers-streams": distributions.box_outliers_streams,
    "scatter-pairs": distributions.scatter_pairs,
    "csv-format-report": landing.csv_file_format_report,
    "csv-encoding-report": landing.encoding_errors_by_file,
    "csv-quarantine": landing.csv_malformed_quarantine,
    "csv-ingest": landing.csv_exports_ingest,
    "manifest-reconciliation": landing.manifest_reconciliation,
    "late-files": landing.late_file_report,
    "artist-weekly-streams": reports.artist_weekly_streams,
    "redelivery-overlap": reports.redelivery_overlap,
    "top-tracks-per-week": reports.top_tracks_per_week,
    "artist-collaborations": reports.artist_collaborations,
    "track-catalogue": tracks.track_catalogue,
    "chart-movements": tracks.chart_movements,
    "implausible-streams": tracks.implausible_stream_counts,
    "feature-correlations": tracks.feature_correlations,
    "mood-clusters": tracks.mood_clusters,
    "dashboard-cube": dashboards.dashboard_cube,
    "weekly-drift": dashboards.weekly_drift,
    "streams-forecast": forecasts.streams_forecast,
    "market-breakouts": dashboards.market_breakouts,
    "csv-vs-typed": landing.csv_vs_typed_consistency,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chartprep", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("strict-load", help="clean every chart line strictly and replace the table")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of landed tables")
    source.add_argument("--csv", help="CSV files with the publishers' own headers")
    p.add_argument("--table", default=f"{warehouse.WAREHOUSE_DB}.{warehouse.CLEANED_TABLE}")
    p.add_argument("--format", help="save to this kind of sink instead of a table")
    p.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the sink")

    p.add_argument("--quarantine", default="chart_quarantine_publisher_lines", help="table for malformed CSV lines")

    p = sub.add_parser("repaired-load", help="mend spellings, clean strictly, replace the table and list the repairs")
    p.add_argument("--tables", required=True)
    p.add_argument("--table", default=f"{warehouse.WAREHOUSE_DB}.cleaned_tracks_repaired")

    p = sub.add_parser("landing-zone-load", help="clean the latest delivery of every landed file, replace the table")
    p.add_argument("--tables", required=True)
    p.add_argument("--table", default=f"{warehouse.WAREHOUSE_DB}.cleaned_tracks_by_file")

    p = sub.add_parser("incremental-load", help="load typed files that landed since the last run")
    q = sub.add_parser("stream", help="clean typed lines that landed since the last run as a stream")
    q.add_argument("cleaning", choices=["strict", "lenient"])
    q.add_argument("--table", required=True)
    for command in (p, q):
        command.add_argument("--landing", required=True, help="folder where typed files land")
        command.add_argument("--path", required=True, help="where the cleaned rows are kept")
        command.add_argument("--checkpoint", required=True, help="folder that remembers what is loaded")

    p = sub.add_parser("csv-strict-load", help="ingest landed CSV exports, clean strictly, replace the table")
    p.add_argument("--tables", required=True)
    p.add_argument("--table", default=f"{warehouse.WAREHOUSE_DB}.cleaned_tracks_from_exports")

    p = sub.add_parser("lenient-export", help="clean leniently and export the rows as CSV")
    p.add_argument("--tables", required=True)
    p.add_argument("--csv", required=True)

    p = sub.add_parser("load-csv", help="load an exported CSV into a table of a dataset")
    p.add_argument("--csv", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("view", help="create or replace a view over a table")
    p.add_argument("--view", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--columns", nargs="*")

    p = sub.add_parser("report", help="run a report and write it as a table or print a preview")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--tables", required=True)
    p.add_argument("--table")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"chartprep {args.command}").getOrCreate()
    from chartprep.context import read_table
    from chartprep.plans.incremental import load_new_files
    from chartprep.streaming.cleaning import run_lenient, run_strict
    from chartprep.plans.cleanings import clean_strict
    from chartprep.sources import sinks
    from chartprep.sources.landed_csv import lines_from_text

    if args.command == "strict-load":
        if args.csv:
            lines, headers = lines_from_text(spark, args.csv)
            cleaned = landing.clean_publisher_lines(spark, lines, args.quarantine, headers)
        else:
            cleaned = clean_strict(read_table(spark, args.tables, "raw_tracks"))
        if args.format:
            sinks.save(cleaned, args.format, dict(o.split("=", 1) for o in args.option))
        else:
            warehouse.load_cleaned(spark, cleaned, args.table)
    elif args.command == "repaired-load":
        warehouse.repaired_strict_load(spark, args.tables, table=args.table)
    elif args.command == "landing-zone-load":
        landing.landing_zone_load(spark, args.tables, table=args.table)
    elif args.command == "incremental-load":
        load_new_files(spark, args.landing, args.path, args.checkpoint)
    elif args.command == "stream":
        run = {"strict": run_strict, "lenient": run_lenient}[args.cleaning]
        run(spark, args.landing, args.table, args.path, args.checkpoint)
    elif args.command == "csv-strict-load":
        landing.csv_clean_strict_load(spark, args.tables, table=args.table)
    elif args.command == "lenient-export":
        warehouse.export_lenient(read_table(spark, args.tables, "raw_tracks"), args.csv)
    elif args.command == "load-csv":
        sinks.load_csv_table(spark, args.csv, args.database, args.table)
    elif args.command == "view":
        sinks.create_view(spark, args.view, args.table, args.columns)
    else:
        df = REPORTS[args.name](spark, args.tables)
        if args.table:
            sinks.replace_table(df, args.table)
        else:
            df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
