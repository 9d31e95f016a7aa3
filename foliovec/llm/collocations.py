"""Extract collocations such as names, terms and fixed expressions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.llm.de_bruijn import DeBruijnGraph
from foliovec.scaling.joins import lookup_join
from foliovec.scaling.ordering import number_rows
from foliovec.storage.workspace import materialize

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    top: int = 2000,
    subsumption_threshold: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Return each language's `top` phrases of 2 to `max_words` words with count >= `min_count`.

    The `text` column is lowercased (A-Z only), split into segments at punctuation and line breaks,
    and split into words at spaces and tabs. A phrase with count `a`, split into parts with counts
    `l` and `r`, scores floor(`MAX_SCORE` * a * a / (l * r)). The lowest-scoring split is used, with
    ties going to the first. A phrase is dropped if a longer phrase accounts for at least
    `subsumption_threshold` of its occurrences. The output columns are `lang`, `rank`, `phrase`,
    `a`, `l`, `r`, `n` (the language's word count) and `score`. Equal scores are ranked by
    descending count, then by the phrase's bytes.

    A null language becomes `UNKNOWN_LANGUAGE`, null and empty texts have no words, and texts are
    never truncated. Duplicate rows are counted each time. Empty input gives an empty result, and
    other columns are ignored.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    phrases = DeBruijnGraph.of(texts, max_words, min_count).phrases()
    phrases = phrases.withColumn("phrase", F.array_join("words", " "))
    candidates = phrases.filter("size(words) > 1").withColumnRenamed("count", "a")
    part_counts = phrases.filter(F.size("words") < max_words).select(
        *_PHRASE_KEY, "count"
    )

    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, subsumption_threshold), part_counts
    )
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = number_rows(materialize(scored, "scored"), ["lang"], sort_order)
    totals = phrases.filter("size(words) = 0").selectExpr("lang", "count AS n")
    top_phrases = ranked.filter(F.col("row_number") <= top).join(totals, "lang")
    return top_phrases.selectExpr(
        "lang", "row_number AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop a phrase if a longer one accounts for at least `threshold` of its occurrences.

    Checking one-word extensions is enough: any longer phrase contains one at least as frequent.
    """
    length = F.size("words") - 1
    subphrase = F.explode(
        F.array(_join_words(1, length), _join_words(2, length))
    ).alias("phrase")
    subphrases = candidates.filter("size(words) > 2").select("lang", subphrase, "a")
    extension_counts = subphrases.groupBy(_PHRASE_KEY).agg(F.max("a").alias("longer"))
    is_subsumed = (
        _to_decimal("longer") * threshold.denominator
        >= _to_decimal("a") * threshold.numerator
    )
    return candidates.join(extension_counts, _PHRASE_KEY, "left").filter(
        F.isnull("longer") | ~is_subsumed
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each phrase.

    Counts for both parts of every split are looked up in one join, with frequent words salted.
    """
    split_pos, length = F.col("cut"), F.size("words")
    part_cols = F.posexplode(
        F.array(_join_words(1, split_pos), _join_words(split_pos + 1, length))
    ).alias("side", "part")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    parts = splits.select(*_PHRASE_KEY, "a", "cut", part_cols)
    counts = counts.withColumnRenamed("phrase", "part")
    parts_with_counts = lookup_join(
        parts, counts, ["lang", "part"], "inner", spread_by=["phrase"]
    )

    side_counts = F.min_by("count", "side").alias("l"), F.max_by("count", "side").alias(
        "r"
    )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("a") * MAX_SCORE,
        _to_decimal("l") * _to_decimal("r"),
    )
    return (
        parts_with_counts.repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "a", "cut")
        .agg(*side_counts)
        .groupBy(*_PHRASE_KEY, "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _join_words(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products are exact up to 38 digits."""
    return F.col(count_col).cast("decimal(19, 0)")
