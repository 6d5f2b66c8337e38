"""License detection using n-gram matching and diagonal voting.

Each document's word n-grams of size k are joined to the template n-grams by hash. Each match votes for a
*diagonal*: its position in the document minus its position in the template. An exact copy puts all its votes on one
diagonal, while insertions and deletions shift later votes to a nearby one. Nearby diagonals are therefore merged
into bands, and each band's span is verified by aligning its words with the template.

The text is read once and never shuffled; only the votes are shuffled.
"""

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.expressions import let, lower_ascii, extract_matches, text_or_empty
from tillwatch.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Matches sequences of digits, letters and non-ASCII characters. Apply after ASCII lowercasing.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 1_000_000

_DOCUMENT_COLUMNS = ["doc_id", "digest", "n_words"]
_TEMPLATE_NGRAMS_SCHEMA = """
    hash bigint, expected array<string>, template_at int,
    template struct<number: int, label: string, words: int, k: int, slack: int, min_similarity: double>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    k: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``licenses`` (verified spans, sorted by position) for each input row.

    A span has ``first_word`` and ``end_word`` (zero-based, end-exclusive), the ``template`` index, its ``label``
    and the ``similarity``: the number of aligned words divided by the span length or the template length,
    whichever is greater. Spans may overlap. A template with fewer than ``k`` words is matched as a single n-gram.

    Null and empty texts have no words and no spans. Duplicate input rows produce duplicate output rows.
    """
    template_ngrams, ngram_sizes = _build_template_ngrams(
        docs.sparkSession, templates, k
    )
    diagonals = (
        _match_ngrams(docs, template_ngrams, ngram_sizes)
        .groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal")
        .agg(collect_set("vote").alias("votes"), count("*").alias("copies"))
    )
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "template.slack"
    )
    bands = (
        diagonals.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(
            sort_array(flatten(collect_list("votes"))).alias("votes"),
            F.max("copies").alias("copies"),
        )
    )
    doc_licenses = bands.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list(_verify_span(col("votes"), col("template")))).alias(
            "licenses"
        ),
        F.max(when(col("template").isNull(), col("copies")))
        .cast("int")
        .alias("copies"),
    )
    return doc_licenses.select(
        inline(array_repeat(struct("doc_id", "n_words", "licenses"), "copies"))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame of the templates' word n-grams and a sorted list of the distinct n-gram sizes."""
    rows = []
    for template_index, template in enumerate(templates):
        words = re.findall(
            LICENSE_WORD_PATTERN, template.text.encode().lower().decode()
        )
        if not words:
            raise ValueError(f"The template for {template.label} has no words")
        ngram_size, slack = min(k, len(words)), ceil(
            (1 - template.min_similarity) * len(words)
        )
        metadata = (
            template_index,
            template.label,
            len(words),
            ngram_size,
            slack,
            float(template.min_similarity),
        )
        rows += [
            (None, words[pos : pos + ngram_size], pos, metadata)
            for pos in range(len(words) - ngram_size + 1)
        ]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates are broadcast and may not exceed {MAX_TEMPLATE_WORDS} words"
        )
    ngrams = spark.createDataFrame(rows, _TEMPLATE_NGRAMS_SCHEMA).withColumn(
        "hash", xxhash64("expected")
    )
    return ngrams, sorted({len(words) for _, words, _, _ in rows})


def _match_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per match, plus a null-template sentinel row per document to retain unmatched documents."""
    field_names = [f"word_{offset}" for offset in range(max(ngram_sizes, default=1))]

    def build_ngrams(words: Column) -> Column:
        shifted = [
            F.slice(words, offset + 1, F.size(words)).alias(name)
            for offset, name in enumerate(field_names)
        ]
        return arrays_zip(*shifted)

    ngrams = let(
        extract_matches(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN),
        build_ngrams,
    )
    tokenized = docs.select(
        "doc_id", xxhash64("text").alias("digest"), ngrams.alias("runs")
    )
    with_word_counts = tokenized.withColumn("n_words", F.size("runs").cast("long"))
    exploded = with_word_counts.select(
        *_DOCUMENT_COLUMNS, posexplode_outer("runs").alias("at", "run")
    )
    words = [col("run")[name] for name in field_names]
    hashes = [
        when(words[size - 1].isNotNull(), xxhash64(*words[:size]))
        for size in ngram_sizes
    ]
    probes = exploded.select(
        "*", posexplode(array(lit(None).cast("long"), *hashes)).alias("probe", "hash")
    )
    is_sentinel = (col("probe") == 0) & (coalesce("at", lit(0)) == 0)
    is_match = col("expected").isNotNull() & (
        F.slice(array(*words), 1, col("template.k")) == col("expected")
    )
    matches = probes.join(broadcast(template_ngrams), "hash", "left").filter(
        is_sentinel | is_match
    )
    vote = when(col("template").isNotNull(), struct("at", "template_at"))
    diagonal = col("at") - col("template_at")
    return matches.select(
        *_DOCUMENT_COLUMNS, "template", diagonal.alias("diagonal"), vote.alias("vote")
    )


def _verify_span(votes: Column, template: Column) -> Column:
    """Greedily align a band's votes with the template. Return the span, or null if below ``min_similarity``."""
    k = template["k"]

    def build_alignment(
        matched_words: Column, end: Column, template_end: Column
    ) -> Column:
        return struct(
            matched_words.alias("words"),
            end.alias("end"),
            template_end.alias("template_end"),
        )

    def extend(acc: Column, vote: Column) -> Column:
        end = vote["at"] + k
        template_end = vote["template_at"] + k
        gain = least(k, end - acc["end"], template_end - acc["template_end"])
        return when(
            gain > 0, build_alignment(acc["words"] + gain, end, template_end)
        ).otherwise(acc)

    def finalize(alignment: Column) -> Column:
        start = votes[0]["at"]
        similarity = alignment["words"] / greatest(
            template["words"], alignment["end"] - start
        )
        span = struct(
            start.cast("long").alias("first_word"),
            alignment["end"].cast("long").alias("end_word"),
            template["number"].alias("template"),
            template["label"].alias("label"),
            similarity.alias("similarity"),
        )
        return when(similarity >= template["min_similarity"], span)

    return when(
        template.isNotNull(),
        aggregate(votes, build_alignment(lit(0), lit(0), lit(0)), extend, finalize),
    )
