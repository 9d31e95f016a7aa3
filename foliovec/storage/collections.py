"""Named collections of page vectors, stored as Parquet under a single root directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec import schemas
from foliovec.functions.vectors import l2_normalize
from foliovec.scaling.concurrency import alongside
from foliovec.scaling.joins import is_in_list, lookup_join, plan_partition_pruning
from foliovec.schemas import COSINE, DOCUMENT_KEY, POINT_KEY, VECTOR_SIZE
from foliovec.storage import hadoop
from foliovec.storage.tables import AppendTable, Commit, KeyedTable
from foliovec.storage.workspace import bloom_filter_options

# `source_id` identifies the upload, run, raster or write that produced a point, and `written_at`
# records when. Both are null for points loaded from a snapshot.
STORED_POINTS_SCHEMA = (
    f"{schemas.POINTS_SCHEMA}, source_id bigint, written_at timestamp"
)
SETTINGS_SCHEMA = f"{schemas.COLLECTIONS_SCHEMA}, encoder string"

DIMENSION_ERROR = "expected dim: %d, got %d"
ENCODER_ERROR = "expected encoder: %s, got %s"

_NUM_PARTITIONS = 64
_REMOVAL_COLUMNS = [*POINT_KEY, "document_id"]


def collection_partition(collection_name: Column) -> Column:
    """Return a collection's hash partition. Names are free text and are never used in paths."""
    return F.pmod(F.xxhash64(collection_name), F.lit(_NUM_PARTITIONS)).cast("int")


def scale_for_distance(points_df: DataFrame, collections_df: DataFrame) -> DataFrame:
    """L2-normalize the vectors of cosine collections, leaving all others unchanged."""
    distances_df = collections_df.select("collection_name", "distance")
    scaled_vector = F.when(
        F.col("distance") == COSINE, l2_normalize("vector")
    ).otherwise(F.col("vector"))
    joined_df = lookup_join(
        points_df, distances_df, ["collection_name"], "left", spread_by=["point_id"]
    )
    return joined_df.withColumn("vector", scaled_vector.cast("array<float>")).drop(
        "distance"
    )


class CollectionStore:
    """Stores the settings and points of any number of collections.

    Every method that modifies points does so in one atomic commit and is safe to retry.
    Each collection is bucketed by document, so looking up, deleting and compacting away a
    document touch only one bucket. `buckets` sets the bucket count of a new store and is persisted
    with it; otherwise the count is 1. Within a bucket, Bloom filters on the point and document
    ids let small changes skip unrelated row groups.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1):
        self.spark = spark
        self.root = root
        self._settings = self.keyed_table(
            "settings", SETTINGS_SCHEMA, ["collection_name"]
        )
        bucket_count_path = f"{root}/_BUCKETS"
        if buckets > 1 and not hadoop.glob(spark, root, "*"):
            hadoop.write_bytes(spark, bucket_count_path, b"%d" % buckets)
        self.buckets = int(hadoop.read_bytes(spark, bucket_count_path) or 1)
        self._points = KeyedTable(
            spark,
            f"{root}/points",
            STORED_POINTS_SCHEMA,
            POINT_KEY,
            shelf=self._shelf(*map(F.col, DOCUMENT_KEY)),
            sort_by=DOCUMENT_KEY,
            gathers=self.buckets > 1,
            options=bloom_filter_options("point_id", "document_id"),
        )

    def adopt(
        self, collections_path: str | None, points_path: str | None = None
    ) -> None:
        """Initialize a new store from existing Parquet tables without copying or modifying them.

        The tables must stay in place until the first `compact`.
        """
        for table, path in (
            (self._settings, collections_path),
            (self._points, points_path),
        ):
            if path is not None:
                table.adopt(path)

    def append_table(self, name: str, schema: str, *bloom_columns: str) -> AppendTable:
        """Open an append-only table under the store root, with Bloom filters on `bloom_columns`."""
        return AppendTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            bloom_filter_options(*bloom_columns),
        )

    def keyed_table(
        self, name: str, schema: str, key: list[str], *bloom_columns: str
    ) -> KeyedTable:
        """Open a keyed table under the store root, with Bloom filters on `bloom_columns`."""
        options = bloom_filter_options(*bloom_columns)
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key, options=options
        )

    def collections(self) -> DataFrame:
        """Return the name, vector size and distance metric of every collection."""
        return self.settings().drop("encoder")

    def settings(self) -> DataFrame:
        """Return the columns of `collections` plus each collection's `encoder`, if known."""
        return self._settings.read()

    def points(self, collection_name: str | None = None) -> DataFrame:
        """Return all points, or those of one collection by scanning only its partitions."""
        if collection_name is None:
            return self._points.read()
        first_partition = collection_partition(F.lit(collection_name)) * self.buckets
        pruned_df = self._points.read(
            F.col("shelf").between(first_partition, first_partition + self.buckets - 1)
        )
        return pruned_df.filter(F.col("collection_name") == collection_name)

    def document(self, collection_name: str, document_id: str) -> DataFrame:
        """Return the points of one document, scanning only its row groups in a single bucket."""
        name_lit = F.lit(collection_name)
        id_lit = F.lit(document_id)
        pruned_df = self._points.read(F.col("shelf") == self._shelf(name_lit, id_lit))
        return pruned_df.filter(
            (F.col("collection_name") == name_lit) & (pruned_df.document_id == id_lit)
        )

    def points_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the points that match a row of `keys_df` on all of its columns."""
        distinct_keys_df = keys_df.distinct()
        candidates_df = self.points_near(keys_df)
        return lookup_join(
            candidates_df,
            distinct_keys_df,
            keys_df.columns,
            "left_semi",
            spread_by=["point_id"],
        )

    def points_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the points matching `keys_df`, pruning the scan as far as possible.

        Reads only the partitions of the collections in `keys_df`, or of its documents if given.
        When the keys are few relative to the store size, reads only row groups that contain one.
        """
        if "document_id" in keys_df.columns:
            partition_expr = self._shelf(*map(F.col, DOCUMENT_KEY))
            partitions_per_key = 1
        else:
            partition_expr = collection_partition(F.col("collection_name"))
            partitions_per_key = self.buckets
        partition_ids, key_filter = plan_partition_pruning(
            self.points(), keys_df, partition_expr
        )
        return self._points.read(
            is_in_list(f"shelf DIV {partitions_per_key}", partition_ids)
        ).filter(key_filter)

    def create(self, settings_df: DataFrame) -> DataFrame:
        """Create and return the missing collections of `settings_df`; leave the rest unchanged."""
        missing_df = settings_df.join(
            self.collections(), "collection_name", "left_anti"
        )
        if not self._settings.is_new() and missing_df.isEmpty():
            return missing_df.limit(0)
        return self._settings.commit(add=missing_df).added()

    def ensure(
        self,
        names_df: DataFrame,
        vector_size: int = VECTOR_SIZE,
        encoder: str | None = None,
    ) -> DataFrame:
        """Create and return a cosine collection for each new `collection_name` in `names_df`."""
        settings_df = _cosine_settings(names_df, vector_size)
        return self.create(
            settings_df.withColumn("encoder", F.lit(encoder).cast("string"))
        )

    def require(
        self,
        collection_name: str,
        vector_size: int = VECTOR_SIZE,
        encoder: str | None = None,
    ) -> str | None:
        """Create a cosine collection if it does not exist, and return its encoder.

        Raises ValueError if an existing collection conflicts with the given vector size or encoder.
        """
        name_lit = F.lit(collection_name).alias("collection_name")
        existing = self.settings().filter(F.col("collection_name") == name_lit).first()
        if existing is None:
            self.ensure(
                self.spark.range(0, 1, 1, 1).select(name_lit), vector_size, encoder
            )
            return encoder
        if existing.vector_size != vector_size:
            raise ValueError(DIMENSION_ERROR % (existing.vector_size, vector_size))
        if encoder is not None and existing.encoder not in (None, encoder):
            raise ValueError(ENCODER_ERROR % (existing.encoder, encoder))
        return existing.encoder

    def unclaimed(self, names_df: DataFrame) -> DataFrame:
        """Return the settings of each `collection_name` in `names_df` that has no encoder."""
        distinct_names_df = names_df.select("collection_name").distinct()
        return (
            self.settings()
            .filter("encoder IS NULL")
            .join(distinct_names_df, "collection_name")
        )

    def claim(self, points_df: DataFrame, encoder: str) -> None:
        """Permanently assign `encoder` to each collection in `points_df` that has none yet.

        Call this before writing the points, so an interrupted load still locks out other encoders.
        """
        self._settings.put(
            self.unclaimed(points_df).withColumn("encoder", F.lit(encoder))
        )

    def recreate(
        self, names_df: DataFrame, points_df: DataFrame, vector_size: int = VECTOR_SIZE
    ) -> Commit:
        """Drop the named collections and recreate them as cosine collections from `points_df`.

        Settings are written last, so an interrupted run still appears incomplete and is retried.
        """
        settings_df = _cosine_settings(names_df, vector_size)
        existing_df = self.points_of(settings_df.select("collection_name"))
        commit = self.commit(
            add=scale_for_distance(points_df, settings_df), remove=existing_df
        )
        self._settings.put(settings_df)
        return commit

    def commit(
        self,
        add: DataFrame | None = None,
        remove: DataFrame | None = None,
        label: str | None = None,
    ) -> Commit:
        """Delete the stored points in `remove`, then insert the points in `add` unchanged.

        Each id in `add` must be new or appear in `remove`. A `label` makes the commit idempotent.
        """
        tombstones_df = None if remove is None else remove.select(_REMOVAL_COLUMNS)
        return self._points.commit(add, tombstones_df, label)

    def upsert(self, points_df: DataFrame, scale: bool = True) -> Commit:
        """Upsert points with unique ids, fully replacing stored points that have the same id.

        Pass `scale=False` to skip vector normalization.
        """
        replaced_df = None
        keys_df = points_df.select(POINT_KEY)
        if not self._points.is_new():
            replaced_df = self.points_near(keys_df).join(
                keys_df, POINT_KEY, "left_semi"
            )
        return self.commit(
            add=self.scaled(points_df) if scale else points_df, remove=replaced_df
        )

    def delete_documents(self, documents_df: DataFrame) -> Commit:
        """Delete all points of the given (collection_name, document_id) pairs, if they exist."""
        return self.commit(remove=self.points_of(documents_df.select(DOCUMENT_KEY)))

    def delete_document(self, collection_name: str, document_id: str) -> Commit:
        """Delete all points of one document, if it exists."""
        return self.commit(remove=self.document(collection_name, document_id))

    def compact(self) -> list[str]:
        """Compact the buckets that have changed and return the superseded directories."""
        with alongside(self.spark, self._settings.compact) as settings_future:
            return self._points.compact() + settings_future.result()

    def scaled(self, points_df: DataFrame) -> DataFrame:
        """Normalize the vectors of `points_df` as each collection's distance metric requires."""
        return scale_for_distance(points_df, self.collections())

    def _shelf(self, collection_name: Column, document_id: Column) -> Column:
        bucket = F.pmod(F.xxhash64(document_id), F.lit(self.buckets)).cast("int")
        return collection_partition(collection_name) * self.buckets + bucket


class CountedStore(CollectionStore):
    """A store that maintains per-collection point counts, so statistics never scan the points.

    Counts are labelled with the points table version they describe, and each commit updates them
    incrementally from its own rows. If a version has no counts, because a change was interrupted
    or made through a plain `CollectionStore`, they are recomputed once with a full scan.
    """

    def counts(self) -> DataFrame:
        """Return `total_vectors` by `collection_name`; a collection without a row is empty."""
        return self._store_counts(_count_deltas(self.points(), 1))

    def commit(
        self,
        add: DataFrame | None = None,
        remove: DataFrame | None = None,
        label: str | None = None,
    ) -> Commit:
        previous_counts_df = self.counts()
        commit = super().commit(add, remove, label)
        deltas_df = _count_deltas(commit.added(), 1).union(
            _count_deltas(commit.removed(), -1)
        )
        self._store_counts(previous_counts_df.union(deltas_df))
        return commit

    def compact(self) -> list[str]:
        previous_counts_df = self.counts()
        superseded_paths = super().compact()
        self._store_counts(previous_counts_df)
        return superseded_paths

    def _store_counts(self, deltas_df: DataFrame) -> DataFrame:
        """Return this version's counts, summing and storing `deltas_df` if it has none yet."""
        totals_df = deltas_df.groupBy("collection_name").agg(
            F.sum("total_vectors").alias("total_vectors")
        )
        table = self.append_table(
            "counts", "collection_name string, total_vectors bigint"
        )
        return table.append(totals_df, self._points.version())


def _count_deltas(points_df: DataFrame, sign: int) -> DataFrame:
    return points_df.select("collection_name", F.lit(sign).alias("total_vectors"))


def _cosine_settings(names_df: DataFrame, vector_size: int) -> DataFrame:
    settings = {"vector_size": F.lit(vector_size), "distance": F.lit(COSINE)}
    return names_df.select("collection_name").distinct().withColumns(settings)
