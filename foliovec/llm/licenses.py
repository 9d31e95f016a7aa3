"""Detect each file's license from its own notice, falling back to the nearest ancestor's license.

Candidate passages are extracted from the full text during the scan, deduplicated, and compared with
the templates as sparse TF-IDF vectors of unigrams and bigrams, using the term as the join key.
IDF is computed from the templates, so a file's result never depends on unrelated files.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliovec.llm.corpus import text_or_empty
from foliovec.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from foliovec.scaling.joins import lookup_join
from foliovec.storage.workspace import materialize

UNRECOGNISED = "NOASSERTION"
# Every built-in template contains at least one of these keywords.
CUE_PATTERN = "(?i)licen[cs]|rights reserved|permission|redistribution|public domain"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser|lib))?\z"
)
# Matches consecutive comment lines, or any other single line.
_BLOCK_PATTERN = r"(?d)(?:[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?)++|.++"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*\n"
_SENTENCE_END_PATTERN = r"[.!?;]\s|\s-+\s"
# Phrases indicating that a file declares its own license, even if no template matches it.
_DECLARATION_PATTERN = (
    r"(?i)spdx-license-identifier\s*:|\blicen[cs]ed\s+under\b|\ball rights reserved"
)
# Matches from a declaration, or a weaker phrase such as "released under", to the end of the line.
_CLAUSE_PATTERN = (
    rf"(?d)(?:{_DECLARATION_PATTERN}|\b(?:released|distributed|available)\s+under\b).*+"
)
# The copyright holder varies by file and does not help identify the license. The match stops at
# the end of the sentence or line, or where the license terms begin.
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?:copyright|\(c\)|©)[ \t(c)©]*\d{4}[^.\n]*?"
    r"(?=[.\n]|$|all rights|licen[cs]|released|distributed|spdx|permission|redistribution)"
)
_WORD_PATTERN = "[a-z0-9]+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.6,
    cue_pattern: str | None = None,
) -> DataFrame:
    """Match `files` (`doc_id`, `/`-separated `path`, `text`) against the license templates.

    Returns one row per input row with `doc_id`, `path`, `license`, `score` (cosine similarity),
    `evidence_path` and `origin`. The origin is `header` or `license_file` if the license comes from
    the file's own text, otherwise `inherited`, or `none` (with null license, score and evidence).

    A match requires a score of at least `threshold`. An unmatched file that declares its own terms
    gets `NOASSERTION` instead of inheriting a license. An unmatched license file also gets
    `NOASSERTION`, which other files can inherit. If a file has several matches, or a directory has
    several license files, the largest term overlap wins, except that a bare "all rights reserved"
    ranks below any license grant. Ties are broken by license, then path, in code point order.

    License files are compared in full. In every file, paragraphs, comments, lines and sentences are
    compared if they match `cue_pattern`. It defaults to `CUE_PATTERN` if every template matches
    that pattern; otherwise all passages are compared.

    Null text is treated as empty, and long texts and lines are never truncated. A file with a null
    path inherits nothing. Duplicate rows each get a result. Other columns are ignored, and empty
    input returns an empty result.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    scanned = files.select(
        "doc_id",
        "path",
        F.regexp_extract("path", "(?s)^.*/", 0).alias("directory"),
        is_license_file.alias("is_license_file"),
        _extract_passages(
            text_or_empty(),
            is_license_file,
            cue_pattern or _build_cue_pattern(templates),
        ).alias("passages"),
    )
    notice_hash = F.sha2(F.nullif(F.to_json("passages"), F.lit("[]")), 256)
    has_declaration = F.exists(
        "passages", lambda passage: passage.rlike(_DECLARATION_PATTERN)
    )
    scanned = materialize(
        scanned.withColumns({"notice": notice_hash, "declares": has_declaration}),
        "notices",
    )
    notices = scanned.select("notice", "passages").dropna().distinct()
    template_vectors = _build_template_vectors(files.sparkSession, templates)
    max_idf = 1 + math.log(max(sum(map(len, templates.values())), 1))
    matches = _find_best_matches(notices, template_vectors, max_idf, threshold)

    own_licenses = lookup_join(
        scanned.drop("passages"), matches, ["notice"], "left", ["doc_id", "path"]
    )
    declared_license = F.coalesce(
        "license", F.when(F.expr("is_license_file OR declares"), UNRECOGNISED)
    )
    own_licenses = materialize(
        own_licenses.withColumn("license", declared_license), "own-licenses"
    )
    resolved = lookup_join(
        own_licenses,
        _resolve_inherited_licenses(own_licenses),
        ["directory"],
        "left",
        ["doc_id", "path"],
    )
    return resolved.selectExpr(
        "doc_id",
        "path",
        "nvl(license, above.license) AS license",
        "round(nvl2(license, score, above.score), 6) AS score",
        "nvl2(license, path, above.path) AS evidence_path",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'
                WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
    )


def _build_cue_pattern(templates: Mapping[str, Sequence[str]]) -> str:
    """Return a prefilter regex that matches every text in `templates`."""
    all_match = all(
        re.search(CUE_PATTERN, text) for texts in templates.values() for text in texts
    )
    return CUE_PATTERN if all_match else f"(?i){_WORD_PATTERN}"


def _extract_passages(
    text: Column, is_license_file: Column, cue_pattern: str
) -> Column:
    """Extract distinct candidate passages, lowercased and with copyright holders removed."""

    def filter_by_cue(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(cue_pattern))

    def expand_paragraph(paragraph: Column) -> Column:
        sentences = filter_by_cue(F.split(paragraph, _SENTENCE_END_PATTERN))
        clauses = F.transform(
            sentences,
            lambda sentence: F.regexp_extract_all(sentence, F.lit(_CLAUSE_PATTERN), 0),
        )
        return F.concat(F.array(paragraph), sentences, F.flatten(clauses))

    blocks = filter_by_cue(F.regexp_extract_all(text, F.lit(_BLOCK_PATTERN), 0))
    paragraphs = F.flatten(
        F.transform(filter_by_cue(F.split(text, _BLANK_LINE_PATTERN)), expand_paragraph)
    )
    candidates = F.when(text.rlike(cue_pattern), F.concat(blocks, paragraphs))
    passages = F.array_prepend(
        F.coalesce(candidates, F.array()), F.when(is_license_file, text)
    )
    normalized = F.transform(
        passages,
        lambda passage: F.regexp_replace(
            F.lower(passage), _COPYRIGHT_HOLDER_PATTERN, " "
        ),
    )
    return F.array_distinct(F.array_compact(normalized))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index with each term's `idf` and L2-normalized weight per template."""
    template_counts = []
    for name, texts in templates.items():
        for words in (
            re.findall(
                _WORD_PATTERN, re.sub(_COPYRIGHT_HOLDER_PATTERN, " ", text.lower())
            )
            for text in texts
        ):
            template_counts.append(
                (name, Counter([*words, *map(" ".join, pairwise(words))]))
            )
    doc_freq = Counter(
        term for _, term_counts in template_counts for term in term_counts
    )
    idf = {
        term: 1 + math.log(len(template_counts) / count)
        for term, count in doc_freq.items()
    }
    postings = {term: [] for term in idf}
    for template_id, (name, term_counts) in enumerate(template_counts):
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append((template_id, name, weight / norm))
    posting_schema = "struct<template: int, license: string, unit_weight: double>"
    rows = [(term, idf[term], postings[term]) for term in idf]
    return spark.createDataFrame(
        rows, f"term string, idf double, postings array<{posting_schema}>"
    )


def _find_best_matches(
    notices: DataFrame, template_vectors: DataFrame, max_idf: float, threshold: float
) -> DataFrame:
    """Return the best `license`, with its `score` and `overlap` (dot product), per matched notice."""
    words = F.regexp_extract_all("passage", F.lit(_WORD_PATTERN), 0)
    bigrams = "filter(transform(words, (word, i) -> word || ' ' || get(words, i + 1)), p -> p > '')"
    # Count terms within each row by run-length encoding the sorted array, to avoid a shuffle.
    run_ends = "filter(transform(terms, (t, i) -> if(t = get(terms, i + 1), 0, i + 1)), e -> e > 0)"
    term_counts = (
        "transform(ends, (e, i) -> struct(terms[e - 1], e - nvl(get(ends, i - 1), 0)))"
    )
    weights = (
        notices.select("notice", F.posexplode("passages").alias("place", "passage"))
        .select("notice", "place", words.alias("words"))
        .withColumn("terms", F.expr(f"sort_array(words || {bigrams})"))
        .withColumn("ends", F.expr(run_ends))
        .selectExpr(
            "notice", "place", f"inline_outer({term_counts}) AS (term, occurrences)"
        )
        .join(F.broadcast(template_vectors), "term", "left")
        # Out-of-vocabulary terms get the maximum IDF, as if they appeared in a single template.
        .withColumn("weight", (1 + F.log("occurrences")) * F.nvl("idf", F.lit(max_idf)))
    )
    norms = weights.groupBy("notice", "place").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    scored = (
        weights.select("notice", "place", "weight", F.inline("postings"))
        .groupBy("notice", "place", "template", "license")
        .agg(F.expr("round(sum(weight * unit_weight), 9) AS overlap"))
        .join(norms, ["notice", "place"])
        .withColumn("score", F.expr("overlap / length"))
        .filter(F.col("score") >= threshold)
        .withColumn("overlap", F.expr(f"if(license = '{RIGHTS_RESERVED}', 0, overlap)"))
    )
    best_match = F.expr(
        "min_by(struct(license, score, overlap), struct(-overlap, license, place))"
    )
    return (
        scored.groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _resolve_inherited_licenses(own_licenses: DataFrame) -> DataFrame:
    """Find the nearest license file in each directory or its ancestors.

    Returns that file's license, score and path as `above`. Directories without one are omitted.
    """
    best_license = (
        "min_by(struct(license, score, path), struct(-nvl(overlap, 0), license, path))"
    )
    dir_licenses = own_licenses.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    dir_licenses = dir_licenses.agg(F.expr(best_license).alias("above"))
    prefix = "if(depth = 0, '', substring_index(directory, '/', depth) || '/')"
    prefixes = F.expr(f"transform(split(directory, '/'), (name, depth) -> {prefix})")
    ancestors = (
        own_licenses.select("directory")
        .distinct()
        .withColumn("ancestor", F.explode(prefixes))
    )
    candidates = lookup_join(
        ancestors, dir_licenses, ["ancestor"], "inner", spread_by=["directory"]
    )
    return candidates.groupBy("directory").agg(
        F.max_by("above", F.length("ancestor")).alias("above")
    )
