"""Small synthetic corpora and helpers for the tests."""

import random
import re
from itertools import combinations

import pyarrow as pa

from recallhouse.llm.corpus import TABLES

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "digest",
        "key",
        "node",
        "size",
        "part",
        "shard",
        "slot",
        "score",
        "kept",
        "rank",
    ),
    *(
        "component_id",
        "matches",
        "host",
        "path",
        "rule",
        "verdict",
        "offset",
        "_salt",
        "id",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 ?!",
    "  two  spaces\n\n and a tab\t ",
    "it's <|endoftext|> <s> not special",
    "Grüße İstanbul ﬁn 😀 日本語𠀋 Привет\u00a0 мир\u2003 \x00\x1f.",
    " " * 70 + "a" * 300,
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "ru", "sa", "vel", "on", "di", "bur"),
):
    """Generate ``num_words`` synthetic words from random syllables."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(spark, rows, schema):
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    extra_exprs = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in column_names
    ]
    return (
        spark.createDataFrame(table, schema)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (row[0], row[1], (*row, None)[2], None, row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_df(spark, full_rows, TABLES["documents"])


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowered)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(texts_by_id, width):
    """Map each document id to the smallest id in its connected component.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least 80%.
    """
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in texts_by_id.items()
    }
    components = {doc_id: doc_id for doc_id in texts_by_id}
    for a, b in combinations(texts_by_id, 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return components


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
