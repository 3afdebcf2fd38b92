"""Command line for the live jobs: `python -m signupflow <job> [options]` (or via spark-submit).

    ingest     decode the topic from the earliest offset into the user store
    count      per-batch window counts every minute into the count store
    stateful   running window counts (complete, update or append mode)
    publish    publish newly landed profile replies to the topic
    tap        print raw topic messages to the console
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from signupflow.schemas import TOPIC
from signupflow.sinks.stores import MongoStore
from signupflow.streaming import jobs


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="signupflow")
    sub = p.add_subparsers(dest="job", required=True)

    def topic_args(sp):
        sp.add_argument("--topic", default=TOPIC)
        sp.add_argument("--servers", help="Kafka bootstrap servers; without it --source names a landing folder")
        sp.add_argument("--source", help="folder of landed topic files")
        sp.add_argument("--checkpoint", required=True)
        sp.add_argument("--max-per-trigger", type=int, help="most Kafka messages or landed files in a micro-batch")
        sp.add_argument("--trigger", default=None, help="available_now, continuous or an interval such as '1 minute'")

    def store_args(sp, what):
        sp.add_argument("--sink", required=True, help=f"{what} store folder, or the MongoDB collection with --mongo-uri")
        sp.add_argument("--mongo-uri", help="store in this MongoDB server instead of a folder")
        sp.add_argument("--database", default="signups", help="MongoDB database")

    ingest = sub.add_parser("ingest")
    topic_args(ingest)
    store_args(ingest, "user")
    ingest.add_argument("--convert-json", action="store_true", help="let MongoDB store strings holding JSON as structured values")

    count = sub.add_parser("count")
    topic_args(count)
    store_args(count, "count")
    count.add_argument("--starting-offsets", default="latest")

    stateful = sub.add_parser("stateful")
    topic_args(stateful)
    stateful.add_argument("--sink", required=True, help="count store folder")
    stateful.add_argument("--mode", default="update", choices=["complete", "update", "append"])
    stateful.add_argument("--watermark", default="2 minutes")

    publish = sub.add_parser("publish")
    publish.add_argument("--replies", required=True, help="folder of landed profile replies")
    publish.add_argument("--rejects", required=True)
    publish.add_argument("--checkpoint", required=True)
    publish.add_argument("--topic", default=TOPIC)
    publish.add_argument("--servers")
    publish.add_argument("--topic-path", help="landing folder for the topic when no Kafka servers are given")
    publish.add_argument("--max-per-trigger", type=int, help="most landed files in a micro-batch")
    publish.add_argument("--trigger", default="available_now")

    tap = sub.add_parser("tap")
    topic_args(tap)
    return p


def store(args: argparse.Namespace) -> str | MongoStore:
    """Where `ingest` and `count` write: a folder, or a MongoDB collection."""
    if args.mongo_uri:
        return MongoStore(args.mongo_uri, args.database, args.sink, getattr(args, "convert_json", False))
    return args.sink


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"signupflow-{args.job}").getOrCreate()
    if args.job == "publish":
        jobs.publish_signups(
            spark, args.replies, args.rejects, args.checkpoint, args.topic, args.servers, args.topic_path,
            trigger=args.trigger, max_files_per_trigger=args.max_per_trigger,
        )
        return
    source = jobs.StreamSource(path=args.source, topic=args.topic, servers=args.servers, max_per_trigger=args.max_per_trigger)
    if args.job == "ingest":
        q = jobs.ingest_users(spark, source, store(args), args.checkpoint, trigger=args.trigger or "continuous")
    elif args.job == "count":
        q = jobs.count_signups_per_batch(
            spark, source, store(args), args.checkpoint, trigger=args.trigger or "1 minute", starting_offsets=args.starting_offsets
        )
    elif args.job == "stateful":
        watermark = None if args.mode == "complete" else args.watermark
        q = jobs.count_signups_stateful(
            spark, source, args.sink, args.checkpoint, mode=args.mode, watermark=watermark, trigger=args.trigger or "1 minute"
        )
    else:
        q = jobs.topic_tap(spark, source, None, args.checkpoint, trigger=args.trigger or "continuous")
    q.awaitTermination()


if __name__ == "__main__":
    main()
