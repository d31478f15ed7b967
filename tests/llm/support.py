"""Helpers for building small test corpora. All text in this directory is synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tillstar.schemas import LONG, TEXT, columns
from tillstar.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key hash content count key node score bits words length item first root token "
    "target pattern held_out ids _lane _bloom_word a.b"
).split()


def random_text(num_words, seed=0, vocabulary=5_000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, num_edits, seed):
    """Return the text with randomly chosen words replaced or dropped."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"x{rng.randrange(9)}"])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (None, "an id is missing here"),
    (None, None),
    (903, "the very same row twice"),
    (903, "the very same row twice"),
    (904, "one id"),
    (904, "with two texts"),
    (-5, "ÉCOLE İstanbul ß 漢字 😀 a\u00a0b \x00 <|endoftext|>"),
    (905, "x" * 100_000),
    (906, random_text(60_000, seed=906)),
]


def table(spark, rows, **column_types):
    """Create a DataFrame with up to three partitions and extra columns to expose name collisions."""
    df = create_local_dataframe(
        spark, rows, columns(**column_types or {"doc_id": LONG, "text": TEXT})
    )
    return df.coalesce(3).select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def sample_rows(sample_dirs, table_name, scale="sf0.01"):
    rows = pq.read_table(sample_dirs / scale / f"{table_name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def ascii_words(text):
    return (text or "").encode().lower().split()


def shingle_set(words, width):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def uses_python(plan):
    return any(marker in plan for marker in ("Python", "Arrow", "Pandas"))
