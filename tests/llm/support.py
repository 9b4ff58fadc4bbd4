"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.session import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row row_key kept score label draw count block shard value position tokens epoch host rule size digest part a.b
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def table(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the records, appending columns whose names collide with the operators' own columns."""
    return with_conflicting_columns(create_small_dataframe(spark, records, schema))


def corpus(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, records, "doc_id long, text string")


class TextGenerator:
    """Generates synthetic text from a random vocabulary."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self.vocabulary = [self.word() for _ in range(3000)]

    def word(self) -> str:
        return "".join(
            self.random.choices(
                string.ascii_lowercase + "éß", k=self.random.randint(2, 9)
            )
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=count)

    def prose(self, num_sentences: int) -> str:
        return " ".join(
            f"{' '.join(self.words(self.random.randint(3, 14)))}.".capitalize()
            for _ in range(num_sentences)
        )

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        edit_indices = self.random.sample(range(len(words)), num_edits)
        return [
            self.word() if index in edit_indices else word
            for index, word in enumerate(words)
        ]
