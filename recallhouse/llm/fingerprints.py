"""Storable MinHash fingerprints, similarity estimation, and near-duplicate clustering with LSH."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.llm.arrays import SLICE_BYTES, Ragged, batch_by_cost, whole_text
from recallhouse.llm.corpus import text_digest
from recallhouse.llm.linking import cluster_texts
from recallhouse.llm.minhash import PERMUTATIONS, LinkRule, compute_signatures
from recallhouse.llm.words import mix64, shingle_sets
from recallhouse.operators.skew import join_with_group_sizes

# A fingerprint keeps 16 bits of each coordinate, so the collision probability is 1 in 65,536.
_DIGITS_PER_COORDINATE = 4


def fingerprints(*texts: Column | str, shingle_words: int = 5) -> Column:
    """Return an array with a MinHash fingerprint (512 hex digits) of each column's full text.

    Texts that differ only in whitespace or ASCII case have equal fingerprints, as do null, empty
    and blank texts. Duplicate texts within a slice are hashed only once.
    """

    def fingerprint_slice(columns: list[pa.Array]) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        signatures = mix64(
            compute_signatures(shingle_sets(encoded.dictionary, shingle_words))
        ).astype(">u2")
        hex_signatures = pa.array([row.tobytes().hex() for row in signatures])
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        offsets = np.arange(0, len(row_major_indices) + 1, len(columns), np.int32)
        return pa.ListArray.from_arrays(offsets, hex_signatures.take(row_major_indices))

    @F.arrow_udf("array<string>")
    def fingerprint_batch(*columns: pa.Array) -> pa.Array:
        costs = sum(
            Ragged.of_bytes(column).lengths + 8 * PERMUTATIONS for column in columns
        )
        slices = batch_by_cost(costs, len(columns) * SLICE_BYTES)
        return pa.concat_arrays(
            [fingerprint_slice([column[rows] for column in columns]) for rows in slices]
        )

    return fingerprint_batch(*map(whole_text, texts))


def fingerprint(text: Column | str, shingle_words: int = 5) -> Column:
    """Return the MinHash fingerprint of a single text column."""
    return fingerprints(text, shingle_words=shingle_words)[0]


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching coordinates in two fingerprints, or null if either is null.

    This estimates the Jaccard similarity of their texts, with a standard error of at most 0.045.
    """

    def count_matches(pair: Column) -> Column:
        def add_match(acc: Column, pos: Column) -> Column:
            first, second = (
                F.substr(pair[side], pos, F.lit(_DIGITS_PER_COORDINATE))
                for side in (0, 1)
            )
            return acc + (first == second).cast("int")

        positions = F.expr(
            f"sequence(1, {PERMUTATIONS * _DIGITS_PER_COORDINATE}, {_DIGITS_PER_COORDINATE})"
        )
        return F.aggregate(positions, F.lit(0), add_match)

    wrapped_pair = F.array(F.array(left, right).cast("array<binary>"))
    return F.transform(wrapped_pair, count_matches)[0] / PERMUTATIONS


def cluster_by_similarity(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, band_size: int = 4
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Signatures are split into LSH bands of ``band_size`` coordinates, which serve as join keys.
    Documents that share enough bands, 3 of 32 by default, are linked if their exact Jaccard
    similarity meets ``threshold``.

    A null, empty or blank text forms a singleton cluster. Duplicate rows are each reported. A null
    id is never the minimum, unless its cluster has no other id. Empty input returns no rows.
    """
    clusters = cluster_texts(
        docs, LinkRule(shingle_words, threshold, band_size, miss=2e-5)
    )
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    return join_with_group_sizes(
        doc_digests, clusters, ["digest"], "copies"
    ).selectExpr("doc_id", "if(n_shingles = 0, doc_id, component_id) AS class_id")
