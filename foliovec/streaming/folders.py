"""Extract PDFs as they land in a folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliovec.operators.extraction import Extractor, filter_top_level_pdfs
from foliovec.streaming.batches import for_each_batch


def start_extraction(
    extractor: Extractor, files: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write matrices and a manifest for each PDF in a stream of files, from a folder or table."""

    def extract_batch(pdfs: DataFrame, label: str) -> None:
        # A folder may contain new files by the time a failed batch is retried. The fingerprint
        # gives such a batch a new label, so none of its steps is skipped as already committed.
        (fingerprint,) = pdfs.agg(F.bit_xor(F.xxhash64("path", "modified_at"))).first()
        extractor.extract(pdfs, f"{label}.{fingerprint}")

    return for_each_batch(
        filter_top_level_pdfs(files), extract_batch, checkpoint, interval
    )
