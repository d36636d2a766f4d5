"""Small synthetic test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tieout.sources.tables import create_local_df

SYLLABLES = {
    "north": ["th", "er", "on", "an", "ing", "st", "ou", "ble", "wh", "ed"],
    "south": ["ción", "os", "ñe", "que", "ra", "do", "ll", "ía", "ga", "ez"],
    "east": ["ков", "ни", "ая", "ст", "ро", "ли", "че", "ва", "му", "да"],
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    id anchor block shard start end spans kept place first window group slice low high weight size rank band path
    component digest sketch class_id n_links n_removed lines number draw row rate copy score lang_pred found item_id
    vector query_id length n_chars carried _salt
""".split()

type Texts = Mapping[int, str | None] | Iterable[tuple[int | None, str | None]]


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


def generate_overlapping_texts(seed: int, count: int = 60) -> dict[int, str | None]:
    """Generate texts sharing passages of varying length, with duplicates, periodic or empty text and odd whitespace."""
    rng = random.Random(seed)
    passages = [
        generate_text((seed, length), length, rng.choice(list(SYLLABLES)))
        for length in (3, 8, 12, 13, 14, 20, 60)
    ]
    texts: list[str | None] = [
        None,
        "",
        " \t\n",
        "a" * 99,
        "a" * 100,
        "a" * 9000,
        "ab " * 5000,
        "ab " * 20,
        "é" * 120,
    ]
    while len(texts) < count:
        parts = [
            rng.choice([rng.choice(passages), generate_text(rng.random(), 9)])
            for _ in range(rng.randint(1, 7))
        ]
        text = rng.choice([" ", "\n", "  \t", "\x0b", " "]).join(parts)
        texts += [text] * rng.choice([1, 1, 1, 3])
    return dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
