"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from hopwright.llm.tables import SCHEMAS
from hopwright.sources.tables import table_path
from tests.build import table

_FUNCTION_WORDS = "the of and to a in is that it for was on with as be by".split()
_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu lé".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "doc",
    "own",
    "key",
    "count",
    "features",
    "score",
    "kept",
    "n_words",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate language-like text that shares no passage with text from another seed."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choices(_FUNCTION_WORDS, [1 / rank for rank in range(1, 17)])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "ÉCOLE école İ ß \xa0   \x1c \x85 日本語 \N{GRINNING FACE} é \x00 nul\x00"),
    (9006, "x" * 5000),
    (9007, generate_text("very long", 30_000)),
    (9008, generate_text("repeated row", 60)),
    (9008, generate_text("repeated row", 60)),
    (9009, "again " * 500),
    (None, generate_text("no id", 40)),
    (-(2**63), "\n\n"),
]


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame with `doc_id`, `text` and the `COLLIDING_COLUMNS`."""
    docs = table(spark, "doc_id BIGINT, text STRING", rows).repartition(3)
    return docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})


def write_corpus_dir(spark, folder: Path, **tables):
    """Write the corpus tables to `folder` as Parquet. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        df = table(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), table_path(str(folder), name))
    return str(folder)


def read_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        table_path(data_dir, table_name), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
