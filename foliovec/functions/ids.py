"""Deterministic ids that are stable across task retries and job reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliovec.functions.vectors import ColumnOrName


def stable_uuid(namespace: str, *parts: ColumnOrName) -> Column:
    """Return a UUID-formatted hash of `namespace` and the non-null `parts`."""
    digest = F.md5(F.concat_ws(":", F.lit(namespace), *parts))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
