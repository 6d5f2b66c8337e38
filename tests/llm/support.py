"""Helpers for building test documents. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "_salt",
    "_of_doc_id",
    "_of_source",
    "_digest",
    "_stays",
    "_blob_id",
    "_secrets",
    "_plan",
    "_draw",
    "_piece_no",
    "blob_id",
    "count",
    "document",
    "fingerprint",
    "first",
    "hash",
    "key",
    "label",
    "Weight",
    "words",
    "a.b",
    "a`b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École \u212a İ ΟΔΟΣ\xa0no\u2003break\x85 \x1c\x00 日本語のテキスト。 😀😀 \ufeff",
    "a  b \n\n c\t.\r\nit's we'll 'll <|endoftext|>  <|endoftext|>. end  ",
)


def generate_text(
    n_words: int, seed: int, syllables: str = "ba ke lo mi nu ra se ti vo zu"
) -> str:
    """Generate synthetic text from random syllables, with a few sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        *rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 4, 1], k=n_words - 1),
        ".",
    ]
    return "".join(token + separator for token, separator in zip(tokens, separators))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS``, with the column name as its literal value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Check that each of ``CONFLICTING_COLUMNS`` appears exactly once with its values unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
