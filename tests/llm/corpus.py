"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "12 345",
    "a",
    "It's   they're\tI'll \r\n end  ",
    "naïve café Straße\u00a0 \u2003 \u0085 next\u3000\nline\u2028 x",
    "中文字符。日本語のテキスト",
    "😀👩\u200d👩\u200d👧 e\u0301 \0 \x1c \ufeff",
    "<|endoftext|> twice <|endoftext|>",
    "a" * 3000,
    " " * 500 + "=" * 700 + "ab" * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids node salt digest text_key place tie range row rows kept group_size score lang_pred matches bucket block"
    " length start payload record_id before tokens system turns query class form component removed_lines"
).split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def generate_text(seed, num_words, alphabet="abcdefghijklmnop"):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
