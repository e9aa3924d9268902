"""Small synthetic test corpora, mostly generated from random syllables."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.frames import create_df

DOC_SCHEMA = "doc_id bigint, text string"
SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
    "wé",
    "zü",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "doc",
    "new",
    "node",
    "root",
    "size",
    "label",
    "count",
    "rank",
    "cut",
    "bucket",
    "a.b",
]
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(random.Random):
    """Generate reproducible words and text from a seed."""

    def words(self, count: int, syllables=SYLLABLES) -> list[str]:
        return [
            "".join(self.choices(syllables, k=self.randint(1, 5))) for _ in range(count)
        ]

    def text(self, word_count: int, syllables=SYLLABLES) -> str:
        return " ".join(self.words(word_count, syllables))

    def edited(self, text: str, edit_count: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), edit_count):
            words[index] = f"edit{self.randrange(10**6)}"
        return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build documents covering null, blank and very long text, a very long word, and null or duplicate IDs."""
    generator = TextGenerator(1)
    duplicate_doc = (-5, generator.text(60))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, generator.text(200_000)),
        *[duplicate_doc] * 4,
        (-6, generator.text(50)),
        (-6, generator.text(50)),
        (None, generator.text(45)),
        (None, None),
        (-7, "x" * 5000 + " \x00 É \U0001f552 İ ΟΔΟΣ"),
    ]


def create_documents_df(spark, values):
    """Create a DataFrame of documents with multiple partitions."""
    return create_df(spark, DOC_SCHEMA, values).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_component_min_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
