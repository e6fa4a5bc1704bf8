"""Command line: run a job over a folder of tables and write its result.

    spark-submit --py-files shoplens.zip shoplens/__main__.py category-jobs --data /data/shop \\
        --start-date 2026-10-08 --end-date 2026-10-28 --start-age 20 --end-age 50 --out /out/categories

    python -m shoplens ad-job --source kafka --option kafka.bootstrap.servers=broker:9092 \\
        --state hdfs:///shop/ad-job
"""

from __future__ import annotations

import argparse

from shoplens.plans import jobs
from shoplens.session import build_session, fit_shuffles


def _write(df, out: str | None) -> None:
    # A result folder is written once; an existing one is an error, never replaced.
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="job", required=True)
    cat = sub.add_parser("category-jobs", help="top categories and their top sessions")
    for name in ("start-date", "end-date", "start-age", "end-age"):
        cat.add_argument(f"--{name}")
    cat.add_argument("--quarantine", help="folder for action rows whose date or time does not parse")
    flow = sub.add_parser("page-jump", help="conversion of each adjacent flow step")
    flow.add_argument("--flow", default="1,2,3,4,5,6,7")
    sub.add_parser("area-top-products", help="top three products per area with city shares")
    sub.add_parser("area-top-names", help="top three product names per area with their top city")
    for p in (cat, flow, sub.choices["area-top-products"], sub.choices["area-top-names"]):
        p.add_argument("--data", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", help="folder for the result (Parquet); printed when absent")
    for p in (cat, flow, sub.choices["area-top-products"]):
        p.add_argument("--jdbc-url", help="append rows to the job's relational table")
    ad = sub.add_parser("ad-job", help="the real-time ad-click job")
    ad.add_argument("--source", default="kafka", help="kafka, or a file format such as parquet")
    ad.add_argument("--path", help="watched folder for a file source")
    ad.add_argument("--option", action="append", default=[], help="source option key=value")
    ad.add_argument("--state", required=True, help="folder for job state, the same at every restart")
    ad.add_argument("--trigger", default="3 seconds")
    ad.add_argument("--threshold", type=int, default=60)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job != "ad-job":
        fit_shuffles(spark, args.data)
    if args.job == "category-jobs":
        conditions = {
            "start_date": args.start_date, "end_date": args.end_date,
            "start_age": args.start_age, "end_age": args.end_age,
        }
        top, sessions = jobs.run_category_jobs(spark, args.data, conditions, args.jdbc_url, args.quarantine)
        _write(top, args.out and f"{args.out}/category_top10")
        _write(sessions, args.out and f"{args.out}/category_session_top10")
    elif args.job == "page-jump":
        _write(jobs.page_jump_ratio_job(spark, args.data, [int(p) for p in args.flow.split(",")],
                                        url=args.jdbc_url), args.out)
    elif args.job == "area-top-products":
        _write(jobs.area_product_top_three_job(spark, args.data, url=args.jdbc_url), args.out)
    elif args.job == "area-top-names":
        _write(jobs.area_product_name_top_three_job(spark, args.data), args.out)
    else:
        from shoplens.sources import read_ad_stream
        from shoplens.streaming.realtime import AdJobConfig, run_ad_pipeline

        options = dict(o.split("=", 1) for o in args.option)
        stream = read_ad_stream(spark, args.source, options, path=args.path)
        query = run_ad_pipeline(stream, args.state, trigger=args.trigger,
                                config=AdJobConfig(threshold=args.threshold))
        query.awaitTermination()


if __name__ == "__main__":
    main()
