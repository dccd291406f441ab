"""Command line: run the warehouse job or a report.

    python -m starmart warehouse --landed DIR [--database NAME]
    python -m starmart warehouse --log-data PREFIX --song-data PREFIX \\
        --log-paths FILE_OR_TABLE [--database NAME] [--append]
    python -m starmart report NAME --landed DIR [--show N]

Locations may use any Hadoop file system scheme. ``--landed`` names a folder
of the landed Parquet inputs; ``--log-data`` and ``--song-data`` name raw JSON
folders (every file below them is read), and ``--log-paths`` the JSON path
list of the log layout (a ``{"jsonpaths": [...]}`` file or a Parquet table).
"""

from __future__ import annotations

import argparse
import sys

from starmart.plans import (
    approx_reports, catalog_reports, etl, graph_reports, log_reports, quality, reports,
)
from starmart.session import build_session
from starmart.sources.warehouse import Warehouse

REPORTS = {
    "table_row_counts": reports.table_row_counts,
    "users_by_level": reports.users_by_level,
    "top_artists": reports.top_artists,
    "top_songs": reports.top_songs,
    "songplays_star_view": reports.songplays_star_view,
    "plays_by_hour": reports.plays_by_hour,
    "plays_by_weekday": reports.plays_by_weekday,
    "daily_active_users": reports.daily_active_users,
    "plays_by_level": reports.plays_by_level,
    "top_users": reports.top_users,
    "top_locations": reports.top_locations,
    "plays_by_user_agent": reports.plays_by_user_agent,
    "weekly_artist_plays": reports.weekly_artist_plays,
    "songs_never_played": reports.songs_never_played,
    "check_not_null": quality.check_not_null,
    "check_primary_key": quality.check_primary_key,
    "check_foreign_key": quality.check_foreign_key,
    "validate_log_records": log_reports.validate_log_records,
    "late_arrivals": log_reports.late_arrivals,
    "duplicate_log_lines": log_reports.duplicate_log_lines,
    "page_status_counts": log_reports.page_status_counts,
    "match_rate_by_day": log_reports.match_rate_by_day,
    "unmatched_songs": log_reports.unmatched_songs,
    "monthly_active_users": log_reports.monthly_active_users,
    "session_summary": log_reports.session_summary,
    "session_length_histogram": log_reports.session_length_histogram,
    "user_first_last_seen": log_reports.user_first_last_seen,
    "level_changes": log_reports.level_changes,
    "artists_with_many_names": catalog_reports.artists_with_many_names,
    "song_id_conflicts": catalog_reports.song_id_conflicts,
    "catalog_by_year": catalog_reports.catalog_by_year,
    "artist_alias_groups": catalog_reports.artist_alias_groups,
    "compare_expected": catalog_reports.compare_expected,
    "approx_distinct_listeners": approx_reports.approx_distinct_listeners,
    "approx_daily_active_users": approx_reports.approx_daily_active_users,
    "approx_top_songs": approx_reports.approx_top_songs,
    "approx_length_quantiles": approx_reports.approx_length_quantiles,
    "song_transition_rank": graph_reports.song_transition_rank,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("warehouse", help="reset, stage, build the star, print row counts")
    job.add_argument("--landed")
    job.add_argument("--log-data")
    job.add_argument("--song-data")
    job.add_argument("--log-paths")
    job.add_argument("--database", default="starmart")
    job.add_argument("--append", action="store_true")
    rep = sub.add_parser("report", help="run one report and print its rows")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--landed", required=True)
    rep.add_argument("--show", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session("starmart")
    if args.command == "report":
        REPORTS[args.name](spark, args.landed).show(args.show, truncate=False)
        return 0
    wh = Warehouse(spark, args.database)
    mode = "append" if args.append else "overwrite"
    if args.landed:
        counts = etl.run_warehouse_job(spark, args.landed, wh, mode=mode, reset=not args.append)
    elif args.log_data and args.song_data and args.log_paths:
        counts = etl.run_from_json(spark, args.log_data, args.song_data, args.log_paths, wh, mode)
    else:
        parser.error("give --landed, or --log-data, --song-data and --log-paths")
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
