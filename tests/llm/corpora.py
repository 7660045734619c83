"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": LABELS_SCHEMA,
}

# Names that collide case-insensitively with the operators' internal columns, and names that need quoting.
COLLIDING_COLUMNS = (
    "row",
    "row_id",
    "KEY",
    "count",
    "node",
    "found",
    "place",
    "block",
    "stem",
    "_salt",
    "a.b",
    "c`d",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "\0",
    "Ünï 😀 cödé\u00a0İΣ\ufeff",
    "line\r\nbreaks\n\n\nand\vtabs\f",
)

SYLLABLES = {
    "aa": ["th", "ing", "wh", "ed", "ly", "sh", "ou", "nd"],
    "bb": ["sch", "ung", "keit", "ü", "pf", "ß", "ein", "zu"],
    "cc": ["ж", "ы", "ст", "ов", "на", "я", "ще", "ко"],
}


def generate_text(seed, num_words, lang="aa"):
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _table(rows, schema):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=TEXTS_SCHEMA):
    """Create a DataFrame, padding rows that are shorter than the schema with nulls."""
    return spark.createDataFrame(_table(rows, schema))


def make_df_from_bytes(spark, texts):
    """Create a DataFrame of documents from raw bytes, which may be invalid UTF-8."""
    return make_df(spark, enumerate(texts), "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )


def write_file(path, rows, schema=DOCUMENTS_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(rows, schema), path)


def write_tables(folder, **rows_by_table):
    """Write the input tables to `folder` and return its path. Unspecified tables are empty."""
    for name, schema in _SCHEMAS.items():
        write_file(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).fetchall()


def add_colliding_columns(df, *extra_columns):
    """Add `COLLIDING_COLUMNS` and `extra_columns` to `df`, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def assert_colliding_columns_preserved(result):
    """Assert that `COLLIDING_COLUMNS` are unchanged and column names are unique. Return the collected rows."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)
