"""Helpers for building small test corpora. All words, people and credentials are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row tag digest file count variant spans kept score overlap length kind value key _metadata"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text. Different seeds share no passages unless the vocabulary is small."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with words unique to the seed and position."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"e{seed}x{index}"
    return " ".join(words)


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra, conflicting columns."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


LONG_TEXT = generate_text(-1, 400_000)
# Null, empty and blank texts, duplicate rows, a duplicate id, null ids and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text(104, 30)),
    (4, generate_text(104, 30)),
    (5, generate_text(105, 30)),
    (5, generate_text(106, 30)),
    (None, generate_text(107, 30)),
    (None, None),
    (-(2**63), "\x00 é\xa0ß 😀 İ"),
    (2**63 - 1, LONG_TEXT),
]
