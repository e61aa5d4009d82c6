"""Command-line entry for the batch jobs, for ``spark-submit`` or ``python -m tagstats``.

    trending <input> <output> <n>   raw post lines -> output/counts and output/top
    clean    <input> <output>       raw post lines -> JSON<TAB>cnt lines
    count    <input> <output>       cleaned lines  -> hashtag<TAB>cnt lines
    rank     <input> <output> <n>   count lines    -> one ranked file
    land     <input> <output>       Parquet capture lines -> output/posts, split by day,
                                    and output/bad_lines
    stream   <job> <source> <root>  a streaming job over a landing folder of
                                    Parquet capture files (or typed posts for
                                    ``typed-counts``); state, tables and
                                    quarantine live under <root>

Inputs are folders or files of text lines, or Parquet tables with a ``value``
column. Any invalid line fails the job unless ``--skip-invalid`` is given.
"""

from __future__ import annotations

import argparse

from tagstats.plans import counts, jobs, landing
from tagstats.schemas import TWEET_LINES_SCHEMA, TWEETS_SCHEMA
from tagstats.session import get_session
from tagstats.streaming import jobs as streams

STREAM_JOBS = {
    "counts": streams.hashtag_counts_stream,
    "top": lambda source, paths, available_now: streams.hashtag_counts_stream(
        source, paths, publish_top=10, available_now=available_now
    ),
    "quarantine": streams.quarantine_stream,
    "hourly": streams.hourly_counts_stream,
    "hourly-watermarked": streams.watermarked_hourly_stream,
    "distinct": streams.distinct_posts_stream,
    "clean-upsert": streams.clean_posts_upsert_stream,
    "late": streams.late_arrival_stream,
    "typed-counts": streams.typed_counts_stream,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagstats", description="Hashtag analytics jobs on Spark")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, with_n in (("trending", True), ("clean", False), ("count", False), ("rank", True)):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        if with_n:
            p.add_argument("n", type=int)
        p.add_argument("--skip-invalid", action="store_true", help="skip invalid lines instead of failing")
        if name in ("trending", "clean"):
            p.add_argument("--lang", default="es")
            p.add_argument("--fold-decoded", action="store_true", help="also lower-case decoded fields")
        if name == "trending":
            p.add_argument("--all-tags", action="store_true", help="count every hashtag, not only the first")
        if name == "count":
            p.add_argument("--weighted", action="store_true", help="weigh each line by its count suffix")
    land = sub.add_parser("land")
    land.add_argument("input")
    land.add_argument("output")
    stream = sub.add_parser("stream")
    stream.add_argument("stream_job", choices=sorted(STREAM_JOBS))
    stream.add_argument("source")
    stream.add_argument("root")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--master", default=None)
    return parser


def run_stream(spark, args) -> None:
    schema = TWEETS_SCHEMA if args.stream_job == "typed-counts" else TWEET_LINES_SCHEMA
    source = streams.file_stream(spark, args.source, schema, args.max_files_per_trigger)
    paths = streams.StreamPaths(args.root)
    query = STREAM_JOBS[args.stream_job](source, paths, available_now=args.once)
    if not args.once:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = get_session(f"tagstats-{args.job}", master=args.master)
    on_error = "drop" if getattr(args, "skip_invalid", False) else "fail"
    if args.job == "trending":
        tags = jobs.TAGS_ALL if args.all_tags else jobs.TAGS_FIRST
        jobs.run_trending(spark, args.input, args.output, args.n, args.lang, tags, args.fold_decoded, on_error)
    elif args.job == "clean":
        jobs.run_clean(spark, args.input, args.output, args.lang, args.fold_decoded, on_error)
    elif args.job == "count":
        jobs.run_count(spark, args.input, args.output, args.weighted, on_error)
    elif args.job == "rank":
        counts.run_rank_count_lines(spark, args.input, args.output, args.n, on_error)
    elif args.job == "land":
        landing.land_posts(spark.read.schema(TWEET_LINES_SCHEMA).parquet(args.input), args.output, [args.input])
    else:
        run_stream(spark, args)


if __name__ == "__main__":
    main()
