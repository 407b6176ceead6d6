"""Command line: ``python -m pitwall report NAME --folder DIR`` or ``python -m pitwall refresh``.

Examples::

    python -m pitwall report gold_driver_stats --folder /data/raw --show 20
    python -m pitwall report season_top_drivers --folder /data/raw --out /data/out/top.parquet
    python -m pitwall refresh --namespace racing --folder /data/raw
    python -m pitwall refresh --namespace racing --responses /data/landed/api_responses \
        --fetch https://timing.example/v1

Spark settings (master, memory, ``spark.checkpoint.dir``) come from ``spark-submit`` or
the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pitwall import reports
from pitwall.session import build_session


def report_names() -> list[str]:
    return sorted(n for n, f in vars(reports).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == reports.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report over a folder of raw tables")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--folder", required=True)
    rep.add_argument("--show", type=int, default=20)
    rep.add_argument("--out", help="write the result as Parquet here instead of showing it")
    ref = sub.add_parser("refresh", help="rebuild the cleaned and reporting tables")
    ref.add_argument("--namespace", required=True)
    ref.add_argument("--folder", help="raw tables as <table>.parquet datasets")
    ref.add_argument("--responses", help="landed responses to ingest the raw tables from")
    ref.add_argument("--seasons", default="2023,2024,2025")
    ref.add_argument("--fetch", metavar="API_URL", help="fetch pending requests from this API root first")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.folder)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    from pitwall.plans.refresh import refresh
    from pitwall.sources.fetch import HttpTransport
    result = refresh(spark, args.namespace, [int(y) for y in args.seasons.split(",")],
                     raw_folder=args.folder, responses_path=args.responses,
                     transport=HttpTransport(args.fetch) if args.fetch else None)
    for w in result.writes:
        print(f"{w.table_name}: {w.row_count} rows, {w.column_count} columns")
    print("lap audit:", result.lap_audit)


if __name__ == "__main__":
    main()
