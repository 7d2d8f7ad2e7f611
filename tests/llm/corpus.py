"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "  padded   and  doubled  ",
    "nul\x00byte and \x1c separators\x85 too",
    "no\xa0break  spaces 　 wide \xa0 ones",
    "İstanbul STRASSE straße ǅ ﬁn",
    "漢字だけで空白のない文章" * 30,
    "🙂 👩‍👩‍👧 emoji 🙂🙂",
    "marker▁inside ▁ and▁ ▁▁ around▁",
    "special <|endoftext|> and  <|endoftext|><s> </s> <unk> <0x0A>",
    "it's they're  's 12 345.6\r\nwindows\r\n \n lines\n",
    "a" * 700,
    "ab " * 300,
    " " * 150,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "start",
    "end",
    "rank",
    "digest",
    "lines",
    "words",
    "spans",
    "removed",
    "removed_lines",
    "n_bytes",
    "first",
    "count",
    "group_size",
    "_share",
    "row",
    "node",
    "root",
    "block",
    "score",
    "ids",
    "length",
    "label",
    "odd.name",
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lower(text: str | None) -> str:
    """Lowercase text using Unicode simple case mapping, which maps each character to exactly one character."""
    return "".join(char.lower()[0] for char in text or "")


def with_edge_case_rows(texts: list[str]) -> Rows:
    """Return shuffled rows of ``texts`` plus edge-case and very long texts, a duplicate row, and duplicate, null and extreme ids."""
    rng = random.Random(1)
    long_text = "\n".join(random_text(rng, 12) for _ in range(5_000))
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                f"{random_text(rng, 3)} {long_text}",
            ]
        )
    )
    rows += [
        rows[0],
        (1, None),
        (1, ""),
        (None, texts[0]),
        (-(2**63), texts[-1]),
        (2**63 - 1, texts[0]),
    ]
    rng.shuffle(rows)
    return rows


def deduplicate_by_id(rows: Rows) -> dict[int, str | None]:
    """Map each non-null id to its lexicographically greatest text (nulls sort first), ordered by id."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda r: (r[0], r[1] is not None, r[1] or ""),
    )
    return dict(sorted_rows)


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame from the rows, adding every column in ``CONFLICTING_COLUMNS``."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def least_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots
