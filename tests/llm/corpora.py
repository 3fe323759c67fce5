"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket row_key others row columns nth digest sketch class_id tile shard start end window "
    "values target score count content payload original cell distance block lane length piece "
    "offset sequence_id quality rank"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "!!! 123 ???",
    "\0\0\0",
    "naïve café 🙂 東京\r\nİß",
]


class TextGenerator:
    """Generate synthetic text from random combinations of syllables."""

    def __init__(self, seed: int, syllables: str = "ka lo mi né su tar ven ö dri pel"):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, num_words: int) -> list[str]:
        lengths = self.random.choices([1, 2, 3, 4], k=num_words)
        return [
            "".join(self.random.choices(self._syllables, k=length))
            for length in lengths
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return `text` with `num_edits` random word substitutions, deletions or insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            num_removed, num_added = self.random.choice([(1, 1), (1, 0), (0, 1)])
            words[index : index + num_removed] = [
                f"{word}x" for word in self.words(num_added)
            ]
        return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a two-partition DataFrame from `rows`, adding any missing `CONFLICTING_COLUMNS`."""
    docs = create_df(spark, schema, rows).repartition(2)
    return docs.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in docs.columns}
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
