"""Incremental secret scanning, backed by a ledger of scanned blobs.

A *blob* is a distinct text, identified by its SHA-256, regardless of how many paths and historical versions contain it.
The ledger records the result of each rule version on each blob, including scans with no findings. Only the
(blob, rule version) pairs missing from the ledger are scanned, and findings are then joined back to every row. New
commits therefore only require scanning new content, and changing a rule only reruns that rule.

The ledger stores offsets, never the secrets themselves. Tasks use only built-in Spark functions.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    encode,
    inline,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillwatch.llm import lookups
from tillwatch.llm.expressions import let, extract_matches, text_or_empty
from tillwatch.operators.joins import unique_column_name
from tillwatch.session import stored, work_folder
from tillwatch.sources.files import append_load_if_absent, read_folder

# A row with a null start only records that the (blob, rule version) pair was scanned.
LEDGER_SCHEMA = (
    "blob_id binary, rule_version string, kind string, start bigint, end bigint"
)
SPANS_TYPE = "array<struct<start: bigint, rule_no: int, end: bigint, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Its leftmost, non-overlapping matches are findings if their ``group`` has at least ``min_chars`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. It changes with the rule, so stale findings are never reused."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials in published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read all ledger entries. Return an empty DataFrame if the folder does not exist."""
    return read_folder(spark, ledger_path, LEDGER_SCHEMA)


def update_ledger(
    docs: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return the number of pairs scanned.

    New entries are appended atomically, so a failed scan is safe to retry.
    """
    rules_by_version = {rule.version: rule for rule in rules}
    versions = lit(list(rules_by_version)).cast("array<string>")
    blobs = docs.select(_blob_id().alias("blob_id"), text_or_empty().alias("text"))
    seen = (
        read_ledger(docs.sparkSession, ledger_path)
        .groupBy("blob_id")
        .agg(collect_set("rule_version").alias("seen"))
    )
    unseen = coalesce(array_except(versions, "seen"), versions).alias("unseen")
    pending = (
        blobs.select("blob_id")
        .distinct()
        .join(seen, "blob_id", "left")
        .select("blob_id", unseen)
    )
    pending = stored(pending.filter(size("unseen") > 0))
    blob_count, pair_count = pending.agg(count("*"), F.sum(size("unseen"))).first()
    if not blob_count:
        return 0
    if blob_count <= lookups.MAX_BROADCAST_ENTRIES and not seen.isEmpty():
        blobs = blobs.join(broadcast(pending.select("blob_id")), "blob_id", "left_semi")
    # Duplicates are also dropped map-side, so a blob shared by many rows is shuffled once per input task.
    to_scan = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
    append_load_if_absent(
        _scan_blobs(to_scan, list(rules_by_version.values())),
        ledger_path,
        uuid.uuid4().hex,
    )
    return pair_count


def find_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    output_col: str = "secrets",
) -> DataFrame:
    """Update the ledger and add each row's findings as the column ``output_col``.

    Findings are structs of start, rule_no, end and kind, ordered by start and then by rule. They span the whole
    match, using zero-based code point offsets with an exclusive end. Findings from different rules may overlap. Null,
    empty and clean texts get an empty array, and duplicate texts get identical findings. If ``ledger_path`` is
    omitted, a new ledger is created in the session's shared folder.
    """
    spark = docs.sparkSession
    ledger_path = ledger_path or work_folder(spark, "secret-ledger")
    update_ledger(docs, ledger_path, rules)
    versions = lit([rule.version for rule in rules]).cast("array<string>")
    rule_no = (array_position(versions, col("rule_version")) - 1).cast("int")
    findings = (
        read_ledger(spark, ledger_path)
        .withColumn("rule_no", rule_no)
        .filter("start IS NOT NULL AND rule_no >= 0")
    )
    join_key = unique_column_name("_blob_id", docs)
    spans = sort_array(collect_set(struct("start", "rule_no", "end", "kind")))
    by_blob = findings.groupBy(col("blob_id").alias(join_key)).agg(
        spans.alias(output_col)
    )
    joined = lookups.join_lookup(
        docs.drop(output_col).withColumn(join_key, _blob_id()),
        by_blob,
        [join_key],
        findings.count(),
    )
    return joined.drop(join_key).withColumn(
        output_col, coalesce(output_col, array().cast(SPANS_TYPE))
    )


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous span of findings with ``marker``. Nulls and texts without findings are unchanged."""
    findings_col = unique_column_name("_secrets", docs)
    text, spans = col("text"), col(findings_col)
    redacted = when(size(spans) == 0, text).otherwise(
        _redact_spans(text, spans, marker)
    )
    return (
        find_secrets(docs, ledger_path, rules, findings_col)
        .withColumn("text", redacted)
        .drop(findings_col)
    )


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and return the ledger entries. The window reuses the blobs' partitioning."""
    scans = [
        when(
            array_contains("unseen", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                lit(rule.kind).alias("kind"),
                _compute_match_offsets(col("text"), rule).alias("steps"),
            ),
        )
        for rule in rules
    ]
    pairs = blobs.select("blob_id", inline(array(*scans))).filter(
        "rule_version IS NOT NULL"
    )
    matches = pairs.select(
        "blob_id",
        "rule_version",
        "kind",
        posexplode_outer("steps").alias("step_no", "step"),
    )
    window = Window.partitionBy("blob_id", "rule_version").orderBy("step_no")
    with_offsets = matches.withColumn(
        "end", when(col("step.counts"), F.sum("step.advance").over(window))
    )
    entries = with_offsets.filter("step.counts OR coalesce(step_no, 0) = 0")
    return entries.select(
        "blob_id",
        "rule_version",
        "kind",
        (col("end") - col("step.chars")).alias("start"),
        "end",
    )


def _compute_match_offsets(text: Column, rule: SecretRule) -> Column:
    """Return each match's length, whether it is a finding, and its end offset relative to the previous match's end.

    No built-in function returns all match positions, so they are derived from the gaps left by splitting on the regex.
    """

    def measure_matches(parts: Column, matches: Column) -> Column:
        return transform(
            matches,
            lambda match, i: struct(
                length(match).alias("chars"),
                (length(parts["groups"][i]) >= rule.min_chars).alias("counts"),
                (length(parts["gaps"][i]) + length(match)).alias("advance"),
            ),
        )

    gaps = split(text, rule.pattern)
    groups = extract_matches(text, rule.pattern, rule.group)
    gaps_and_groups = struct(gaps.alias("gaps"), groups.alias("groups"))
    return let(
        extract_matches(text, rule.pattern),
        lambda matches: when(
            size(matches) > 0,
            let(gaps_and_groups, lambda parts: measure_matches(parts, matches)),
        ),
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace the spans with ``marker``, merging any that overlap or are adjacent.

    With starts and ends sorted independently, the text to keep lies between each end and the next start, if that start
    is greater. The text is sliced as fixed-width UTF-32, so seeking to an offset needs no scan from the beginning.
    """

    def join_gaps(parts: Column) -> Column:
        def extract_gap(start: Column, i: Column) -> Column:
            end = parts["until"][i]
            gap_bytes = substring(
                parts["wide"],
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            decoded = decode(concat(lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")
            return when((end > start) | (i == 0) | (i == size(spans)), decoded)

        return array_join(transform(parts["since"], extract_gap), marker)

    text_and_bounds = struct(
        encode(text, "UTF-32").alias("wide"),
        concat(array(lit(0)), sort_array(spans["end"])).alias("since"),
        concat(spans["start"], array(length(text))).alias("until"),
    )
    return let(text_and_bounds, join_gaps)
