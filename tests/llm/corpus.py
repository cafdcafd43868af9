"""Synthetic corpora, reference implementations and helpers for the LLM tests."""

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names the operators use themselves, added to test inputs to catch name collisions.
COLLIDING_COLUMN_NAMES = """
    key node root member row digest ids start starts length lengths offset slot shard score grade tree kept first
    count n_tokens fingerprint sequence_id cells area part rank
""".split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "It's   THEIR  café, isn't it?\n\n\nWe'll see...  12,345.67   x　y  z ",
    "café İstanbul ΟΔΟΣ ǅ ﬁ 日本語のテキスト。😀👍🏽 \x00\x1c\x85",
    "before\n\n<|endoftext|> after  <|startoftext|><|endoftext|>x <|ENDOFTEXT|> <|endof",
    "a" * 300,
    "ab " * 200,
]

_SYLLABLES = "ka lo mi tren su vé ach the on ing er ßu".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate deterministic text from synthetic words, punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Return regular documents mixed with null, empty, unusual, very long and duplicate texts, and null and duplicate ids."""
    docs: list[Doc] = [(3 * i - 20, generate_text(10 + 13 * i, i)) for i in range(30)]
    docs += [(100 + i, text) for i, text in enumerate([None, None, *EDGE_CASE_TEXTS])]
    docs += [
        (200, generate_text(40_000, 200)),
        (201, docs[20][1]),
        (202, f"{docs[29][1]} more"),
        (2**62, docs[25][1].upper()),
    ]
    docs += [
        docs[8],
        docs[8],
        (docs[9][0], generate_text(50, 300)),
        (None, generate_text(60, 301)),
        (None, docs[12][1]),
        (None, None),
    ]
    random.Random(0).shuffle(docs)
    return docs


def create_documents_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a documents DataFrame with at most three partitions, including the colliding columns."""
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    return with_colliding_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in COLLIDING_COLUMN_NAMES."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    """Load a tokenizer directly with the tokenizers library."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def reference_token_ids(tokenizer_name: str, docs: Sequence[Doc]) -> list[list[int]]:
    """Return the reference tokenizer's token ids for the full text of each document."""
    encodings = load_reference_tokenizer(tokenizer_name).encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
