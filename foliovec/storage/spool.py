"""Offload large binary values to shared storage, so only their small locators are shuffled."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.storage.files import Folder
from foliovec.storage.workspace import temporary_folder

LOCATOR_TYPE = "struct<pack: string, start: bigint, size: bigint>"


@dataclass(frozen=True)
class Spool:
    """A directory of pack files, each holding the concatenated distinct values of one batch.

    Pack files are content-addressed, so a retried task produces the same locators, and locators
    from a lost executor remain valid.
    """

    folder: Folder

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Spool":
        """Create a spool that is cleaned up by the enclosing `temporary_tables` block."""
        return cls(Folder.at(spark, temporary_folder(spark, "spool")))

    def put(self, values: pa.Array) -> pa.StructArray:
        """Store binary `values` and return their locators. Null values get null locators."""
        encoded = values.dictionary_encode()
        distinct_values = encoded.dictionary.to_pylist()
        pack_bytes = b"".join(distinct_values)
        sizes = np.array(list(map(len, distinct_values)), np.int64)
        pack_name = sha256(pack_bytes).hexdigest()
        if distinct_values:
            self.folder.write(pack_name, pack_bytes)
        fields = [pa.repeat(pack_name, len(sizes)), np.cumsum(sizes) - sizes, sizes]
        return pa.StructArray.from_arrays(fields, ["pack", "start", "size"]).take(
            encoded.indices
        )

    def get(self, locator: dict | None) -> bytes | None:
        """Return the value at `locator`, reading only its byte range from the pack file."""
        if locator is None:
            return None
        if (pack_file := self.folder.open(locator["pack"])) is None:
            raise FileNotFoundError(
                f"{self.folder.uri} has lost the pack {locator['pack']}"
            )
        with pack_file:
            return pack_file.read_at(locator["size"], locator["start"])

    def park(self, df: DataFrame, column: str) -> DataFrame:
        """Offload a binary `column` and replace it with locators, without a shuffle."""

        def offload_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column_index = batch.schema.get_field_index(column)
                yield batch.set_column(column_index, column, self.put(batch[column]))

        return df.mapInArrow(
            offload_batches,
            df.withColumn(column, F.lit(None).cast(LOCATOR_TYPE)).schema,
        )
