"""Builders for small test corpora. All texts, names, addresses and credentials are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_key copies given size spans score kept words places piece length offset set_id origin "
    "n_words component_id sequence_id peers draw quality digest payload candidates shard"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "naïve café\x1cx   😀 İ K",
    "\0",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(
    rng: random.Random, num_words: int, syllable_range: tuple[int, int] = (1, 3)
) -> str:
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    samples = (
        rng.choices(syllables, k=rng.randint(*syllable_range)) for _ in range(num_words)
    )
    return " ".join(map("".join, samples))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, records: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, records).repartition(3)
    )


def make_records_with_ids(texts: list[str | None]) -> list[tuple]:
    """Assign sequential IDs, then append two copies of the last row: one exact, one with a null ID."""
    return [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, texts[-1])]


def sort_records(records) -> list[tuple]:
    """Sort records in the same order as :func:`tests.helpers.rows`."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
