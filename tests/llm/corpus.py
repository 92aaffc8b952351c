"""Small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

# A null, texts with no words or letters, unusual Unicode, and a 300,000-character text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 ?!",
    "İΣ ß\x00 \U0001f600 漢字",
    "la lo " * 50_000,
]

# Names the operators use for output or intermediate columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = [
    *"doc page score SIZE count group row n rare host path rule leaks found pii strength".split(),
    "odd.`name",
]


def documents(spark, texts, **columns):
    """Build a documents DataFrame, with sequential ids from 0 unless `doc_id` is provided."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    values = {"doc_id": range(len(texts)), "text": texts, **columns}
    arrays = {
        name: pa.array(list(column), types.get(name)) for name, column in values.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def edge_case_documents(spark):
    """Return `EDGE_CASE_TEXTS`, a duplicate row (id 50) and a null id, with colliding columns."""
    texts = [*EDGE_CASE_TEXTS, "twice the same", "twice the same", "without an id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    nulls = [None] * len(texts)
    return with_colliding_columns(
        documents(spark, texts, doc_id=ids, lang=nulls, source=nulls)
    )


def with_colliding_columns(df):
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def generate_text(seed, n_words, syllables="ka ri mo te su na pe lo"):
    """Generate `n_words` random words, each made of two to four of the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def table(df):
    return df.toArrow().to_pandas()


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
