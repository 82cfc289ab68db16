"""Small synthetic corpora for tests."""

import random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "It's   we'll\n\n  they'RE 123 4.5 \n",
    "naïve Ünïcödé İß 日本語 🙂\u200d🙂 e\u0301",
    "no\u00a0break \u2003 em \u0085 \x1c\x00 control \u3000",
    "<|endoftext|> in the text",
    "the same words",
    "the same words",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node root item check key keys size count copies row block number name score spans line_no shared n_removed_lines "
    "page stripe vector rank weight n_words part depth band shard high low digest"
).split()


def documents(spark, texts, **columns):
    """Build a DataFrame of `texts` with ids from 0, plus extra columns whose names collide with internal ones."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in columns)]
    )
    return with_conflicting_columns(
        make_df(spark, schema, *zip(range(len(texts)), texts, *columns.values()))
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def with_duplicate_and_null_ids(docs, column="doc_id"):
    """Return every row twice, plus a third copy with a null id."""
    return docs.union(docs).union(docs.withColumn(column, F.lit(None).cast("long")))


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def read_input_as_dict(input_dir, table, key, value):
    """Read an input table into a dict that maps the `key` column to the `value` column."""
    columns = pq.read_table(
        f"{input_dir}/{table}.parquet", columns=[key, value]
    ).to_pydict()
    return dict(zip(columns[key], columns[value]))


def collect_as_dict(df, value, key="doc_id"):
    columns = df.select(key, value).toArrow().to_pydict()
    assert len(set(columns[key])) == len(columns[key])
    return dict(zip(columns[key], columns[value]))
