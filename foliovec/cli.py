"""Turn PDFs and images into page embeddings, and manage the collections that hold them."""

import argparse
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.media.models import OnnxEncoder, TransformersEncoder
from foliovec.media.toolkit import Toolkit
from foliovec.operators import catalog, changes, ingest, intake
from foliovec.operators.extraction import Extractor
from foliovec.operators.pruning import prune_folder
from foliovec.plans import discover_jobs
from foliovec.search.questions import answer_questions
from foliovec.session import build_session, prepare_session
from foliovec.sources.folders import list_folder, read_files, stream_folder
from foliovec.sources.inventory import read_inventory
from foliovec.storage.collections import CountedStore
from foliovec.storage.files import Folder
from foliovec.storage.workspace import temporary_tables
from foliovec.streaming.folders import start_extraction

Options = argparse.Namespace


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Store the PDFs and images of a folder in a collection, and answer for each file."""
    store = CountedStore(spark, options.store, options.buckets)
    files = _load_inventory(spark, options) or list_folder(
        spark, options.folder, recursive=True
    )
    uploads = intake.files_as_uploads(files, options.collection, options.ingest_id)
    uploads = uploads.withColumn(
        "document_id", F.lit(options.document_id).cast("string")
    )
    cache = ingest.page_cache(store) if options.reuse else None
    ingest.ingest(
        store, read_files(uploads, options.folder), _build_toolkit(options), cache
    )
    return (
        ingest.get_responses_table(store).read().join(uploads, "upload_id", "left_semi")
    )


def _extract(spark: SparkSession, options: Options) -> DataFrame:
    """Save token matrices and a manifest for the named PDFs, or for all that still lack them."""
    tools = _build_toolkit(options)
    extractor = Extractor(
        spark, options.output_folder, options.logs, tools, options.cache
    )
    if options.inventory:
        return extractor.extract_changes(
            options.folder, _load_inventory(spark, options)
        )
    if options.names:
        return extractor.extract_named(
            options.folder, _create_string_df(spark, "file_name", options.names)
        )
    return extractor.resume_folder(options.folder)


def _prune(spark: SparkSession, options: Options) -> DataFrame:
    """Copy extracted output to a new folder, without orphaned files and stale pages."""
    return prune_folder(
        spark, options.folder, options.output_folder, options.pruned_folder
    )


def _watch(spark: SparkSession, options: Options) -> DataFrame:
    """Extract PDFs as they land in a folder."""
    logs = f"{options.state_folder}/logs"
    checkpoint = f"{options.state_folder}/checkpoint"
    extractor = Extractor(
        spark, options.output_folder, logs, _build_toolkit(options), options.cache
    )
    arriving = stream_folder(spark, options.folder, ".pdf")
    start_extraction(
        extractor, arriving, checkpoint, options.interval
    ).awaitTermination()
    return extractor.manifest_log.read().drop("pages")


def _documents(spark: SparkSession, options: Options) -> DataFrame:
    """List the stored documents."""
    return catalog.list_documents(CountedStore(spark, options.store).points())


def _stats(spark: SparkSession, options: Options) -> DataFrame:
    """Tell the number of vectors of each collection."""
    return catalog.stored_stats(CountedStore(spark, options.store))


def _scroll(spark: SparkSession, options: Options) -> DataFrame:
    """Fetch one batch of a collection's points in id order, without their vectors."""
    points = CountedStore(spark, options.store).points(options.collection)
    return catalog.scroll(points, options.collection, options.limit, options.after)


def _delete(spark: SparkSession, options: Options) -> DataFrame:
    """Remove documents from a collection."""
    ids = _create_string_df(spark, "document_id", options.document_ids)
    documents = ids.withColumn("collection_name", F.lit(options.collection))
    CountedStore(spark, options.store).delete_documents(documents)
    return ids.select(
        F.format_string(changes.DELETE_SUCCESS_MESSAGE, "document_id").alias("message")
    )


def _search(spark: SparkSession, options: Options) -> DataFrame:
    """Find the pages of a collection that answer typed questions."""
    points = CountedStore(spark, options.store).points(options.collection)
    numbered = {
        "query_id": range(len(options.questions)),
        "question": options.questions,
    }
    questions = spark.createDataFrame(pa.table(numbered))
    encoder = (
        _build_toolkit(options).encoder if options.checkpoint or options.onnx else None
    )
    hits = answer_questions(questions, encoder, points)
    return hits.orderBy("query_id", "hit_rank")


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Rewrite a store's changed buckets, and list the folders it no longer needs."""
    return _create_string_df(
        spark, "superseded", CountedStore(spark, options.store).compact()
    )


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the complete jobs over a folder of input tables."""
    return discover_jobs()[options.job](spark, options.data_dir)


def _create_string_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(pa.table({name: pa.array(values, pa.string())}))


def _load_inventory(spark: SparkSession, options: Options) -> DataFrame | None:
    return options.inventory and read_inventory(
        spark, options.inventory, options.prefix
    )


def _build_toolkit(options: Options) -> Toolkit:
    if options.checkpoint:
        return Toolkit(encoder=TransformersEncoder(options.checkpoint))
    if options.onnx:
        return Toolkit(
            encoder=OnnxEncoder(Folder.at(SparkSession.active(), options.onnx))
        )
    return Toolkit()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliovec", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for argument in arguments:
            added.add_argument(argument)
        added.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
        return added

    def with_model(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        model = added.add_mutually_exclusive_group()
        model.add_argument("--checkpoint", help="a `transformers` page retrieval model")
        model.add_argument("--onnx", metavar="FOLDER", help="a model exported to ONNX")
        return added

    def with_inventory(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument(
            "--inventory", metavar="REPORT", help="the bucket's Parquet inventory"
        )
        added.add_argument(
            "--prefix", default="", help="the folder's key in that bucket"
        )
        return added

    ingesting = with_inventory(
        with_model(command(_ingest, "store", "collection", "folder"))
    )
    ingesting.add_argument(
        "--reuse", action="store_true", help="never encode a page twice"
    )
    ingesting.add_argument("--document-id", help="store all files under this id")
    ingesting.add_argument(
        "--buckets", type=int, default=16, help="per collection of a new store"
    )
    ingesting.add_argument(
        "--ingest-id",
        default=uuid.uuid4().hex,
        help="repeat it to resume without adding twice",
    )
    extracting = with_inventory(
        with_model(command(_extract, "folder", "output_folder"))
    )
    extracting.add_argument("names", nargs="*")
    extracting.add_argument(
        "--logs", metavar="FOLDER", help="keeps logs and the last inventory"
    )
    command(_prune, "folder", "output_folder", "pruned_folder")
    watching = with_model(command(_watch, "folder", "output_folder", "state_folder"))
    watching.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    for added in (extracting, watching):
        added.add_argument(
            "--cache", metavar="FOLDER", help="keeps matrices, to encode none twice"
        )
    command(_documents, "store")
    command(_stats, "store")
    scrolling = command(_scroll, "store", "collection")
    scrolling.add_argument("--limit", type=int, default=catalog.SCROLL_BATCH)
    scrolling.add_argument(
        "--after", metavar="POINT_ID", help="the last id of the batch before"
    )
    command(_delete, "store", "collection").add_argument("document_ids", nargs="+")
    searching = with_model(command(_search, "store", "collection"))
    searching.add_argument("questions", nargs="+")
    command(_compact, "store")
    running = command(_run)
    running.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    running.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show the start of it."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    prepare_session(spark)
    with temporary_tables(spark):
        result = options.action(spark, options)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(50, truncate=100)
