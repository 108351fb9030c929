"""Command line: run the batch backfill or the continuous job.

    python -m tillflow batch --messages s3://feed/pos_messages/ --warehouse s3://warehouse/demos --prefix east
    python -m tillflow stream --source s3://feed/pos_messages/ --source-kind messages \\
        --warehouse s3://warehouse --checkpoint s3://checkpoints/east --prefix east

On a cluster, ship the package with ``--py-files`` and hand this file to
spark-submit with the same arguments.

``--responses`` switches either job from the fixed loyalty response to the
per-barcode lookup against a loyalty-response table.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tillflow.operators.loyalty import prepare_responses
from tillflow.plans.batch import Targets, run_batch_job
from tillflow.schemas import LOYALTY_RESPONSES
from tillflow.session import build_session
from tillflow.sources.broker import read_broker_records, records_to_envelope
from tillflow.sources.files import read_document_files
from tillflow.sources.messages import read_message_table, to_envelope
from tillflow.streaming.job import SOURCE_KINDS, PipelineConfig, run_pipeline


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    batch = jobs.add_parser("batch", help="deduplicate, validate, enrich and append once")
    source = batch.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="message table (Parquet) to backfill from")
    source.add_argument("--files", help="drop folder of *.json POS documents to backfill from")
    source.add_argument("--records", help="table of stored broker records (Parquet) to backfill from")
    batch.add_argument("--warehouse", required=True, help="folder that holds the three tables")
    batch.add_argument("--prefix", default="pos", help="table name prefix")
    batch.add_argument("--now", type=dt.datetime.fromisoformat, help="time to stamp rows with, UTC unless it names an offset (default: now)")
    batch.add_argument("--run-id", help="write replaceable partitions under this id, so the run can be repeated")

    stream = jobs.add_parser("stream", help="run the continuous job")
    stream.add_argument("--source", required=True, help="folder the stream watches, or Kafka bootstrap servers")
    stream.add_argument("--source-kind", choices=SOURCE_KINDS, default="messages")
    stream.add_argument("--topic", help="topic to read when the source is kafka")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True, help="stream progress and dedup state")
    stream.add_argument("--namespace", default="demos")
    stream.add_argument("--prefix", default="pos")
    stream.add_argument("--trigger", help="processing-time trigger, such as '30 seconds'")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    for sub in (batch, stream):
        sub.add_argument("--responses", help="loyalty-response table (Parquet) for the per-barcode lookup")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"tillflow-{args.job}")
    responses = spark.read.schema(LOYALTY_RESPONSES).parquet(args.responses) if args.responses else None
    if args.job == "batch":
        if args.messages:
            messages = to_envelope(read_message_table(spark, args.messages))
        elif args.records:
            messages = records_to_envelope(read_broker_records(spark, args.records))
        else:
            messages = read_document_files(spark, args.files)
        prepared = prepare_responses(responses) if responses is not None else None
        run_batch_job(messages, Targets.under(args.warehouse, args.prefix), args.now, prepared, run_id=args.run_id)
        return
    config = PipelineConfig(
        warehouse=args.warehouse,
        checkpoint=args.checkpoint,
        namespace=args.namespace,
        table_prefix=args.prefix,
        source=args.source,
        source_kind=args.source_kind,
        topic=args.topic,
    )
    query = run_pipeline(spark, config, responses, available_now=args.available_now, processing_time=args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
