"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapharbor.plain_sql import plain_sql

Docs = list[tuple[int | None, str | None]]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "tag",
    "row",
    "node",
    "key",
    "spans",
    "words",
    "removed",
    "n_words",
    "kept",
    "start",
    "a.b",
)


def create_corpus_df(
    spark: SparkSession, docs: Docs, id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame of ``docs``, with extra columns that collide with internal column names."""
    ids = [doc_id for doc_id, _ in docs]
    texts = [text for _, text in docs]
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = (
        lit(name if i % 2 else None).cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    )
    return spark.createDataFrame(table).repartition(3).select("*", *extra_cols)


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = generate_random_words(rng, n_inserted)
    return words


def generate_edge_case_corpus(seed: int) -> Docs:
    """Generate exact and near duplicates, shared passages, periodic and long texts, nulls, and repeated ids and rows."""
    rng = random.Random(seed)
    originals = [
        generate_random_words(rng, n_words)
        for n_words in (3, 5, 12, 34, 35, 36, 60, 90, 150, 150, 400)
    ]
    passage = generate_random_words(rng, 55)
    long_doc = generate_random_words(rng, 90_000)
    word_lists = [
        *originals,
        *(
            apply_random_edits(rng, words, n_edits)
            for words in originals
            for n_edits in (0, 1, 1, 2, 3, 5)
        ),
        *(
            generate_random_words(rng, rng.randint(0, 40))
            + passage
            + generate_random_words(rng, rng.randint(0, 40))
            for _ in range(30)
        ),
        *(generate_random_words(rng, 80) for _ in range(10)),
        *(rng.choices(["a", "b"], weights=[30, 1], k=300) for _ in range(4)),
        generate_random_words(rng, 20)
        + ["again"] * 300
        + generate_random_words(rng, 20),
        generate_random_words(rng, 7) * 12,
        ["once"] * 35,
        ["twice"] * 36,
        long_doc + long_doc[500:540],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, None, "", " \t\r\n\x0b\x0c", "x" * 200, "y" * 201, "z" * 3000]
    texts += ["한글🙂" * 60, "a\x00 a", "no\u00a0break"]
    texts += ["\n\t ".join(originals[6]) + "\r\n", " ".join(originals[7]).upper()]
    duplicate_text = " ".join(generate_random_words(rng, 70))
    unique_texts = [" ".join(generate_random_words(rng, 60)) for _ in range(4)]
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        *zip((901, 901, None, None), unique_texts),
        (-(2**63), texts[10]),
    ]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def read_docs(data_dir: str, table_name: str = "documents") -> Docs:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{Path(data_dir, 'documents.parquet')}'"
        )
        return conn.sql(plain_sql(query_name)).to_arrow_table()


def components(n_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    node_components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = node_components[src] | node_components[dst]
        for node in merged:
            node_components[node] = merged
    return node_components
