"""Near-duplicate removal using an inverted index on MinHash signature coordinates.

Each document is indexed by its 128 (coordinate, value) pairs. Documents that collide in enough of
them (80 for a similarity of 0.8) are compared on their full shingle sets.
"""

from pyspark.sql import DataFrame

from recallhouse.llm.corpus import pack_rows, text_digest
from recallhouse.llm.linking import cluster_texts
from recallhouse.llm.minhash import LinkRule
from recallhouse.operators.skew import join_with_group_sizes, lookup_join


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Documents are linked if
    the Jaccard similarity of their distinct shingles reaches ``similarity``. The component id is
    the smallest ``doc_id`` in the connected component, and that document is kept.

    A text with fewer than ``shingle_words`` words has one shingle. Null, empty and blank texts have
    none and are never linked, even to identical texts. Long texts are not truncated. Duplicate rows
    are each reported. A null id becomes the component id only if the component has no other id.
    Empty input returns no rows.
    """
    clusters = cluster_texts(docs, LinkRule(shingle_words, similarity))
    component_sql = "if(n_shingles = 0, doc_id, component_id)"
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    return join_with_group_sizes(
        doc_digests, clusters, ["digest"], "copies"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_sql} AS component_id",
        f"doc_id <=> {component_sql} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    One row with the smallest id is kept, even if that id or the whole row is duplicated. Rows
    without words form no groups and are all kept. Texts are filtered with a single join, unless
    there are duplicate ids.
    """
    clusters = cluster_texts(docs, LinkRule(shingle_words, similarity))
    duplicates = clusters.where("n_shingles > 0 AND (copies > 1 OR NOT represents)")
    dedup_lookup = duplicates.select("digest", "component_id", "represents")
    sizes = clusters.selectExpr("digest", "copies AS size")
    joined = lookup_join(
        pack_rows(docs, text_digest()), dedup_lookup, ["digest"], "left", sizes=sizes
    )
    is_unmatched = "represents IS NULL"
    is_representative = "represents AND row.doc_id <=> component_id"
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return joined.where(f"{is_unmatched} OR {is_representative}").select("row.*")
    return (
        joined.where(is_unmatched)
        .union(joined.where(is_representative).dropDuplicates(["digest"]))
        .select("row.*")
    )
