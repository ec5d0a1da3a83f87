"""Filter rows by a set of keys while avoiding a shuffle of non-matching rows.

Small key sets are broadcast. For large sets, a size-bounded Bloom filter is broadcast instead, and
only rows that pass it are joined to the keys. A saturated filter produces more false positives but
does not affect correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.settings import BROADCAST_ROWS

# The Bloom filter has one row per block. A key sets one bit in each 64-bit word of its block. The
# false positive rate is about 1 in 300 until the block limit is reached.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_MOST_BLOCKS = 2**20


class KeySet:
    """A set of join keys backed by the ``keys`` DataFrame, which may contain duplicates.

    Pass ``count`` unless ``keys`` is cheap to count. Keys are matched against columns with the same
    names and types. Nulls never match.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        self._keys = keys
        self._count = keys.count() if count is None else count
        self.is_small = self._count <= BROADCAST_ROWS.of(keys.sparkSession)

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches without shuffling it."""
        if self.is_small:
            return self.split(df)
        key_hash = f"xxhash64({', '.join(self._keys.columns)})"
        num_blocks = min(self._count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
        block_index = (
            f"pmod(shiftright({key_hash}, {6 * _WORDS_PER_BLOCK}), {num_blocks})"
        )
        masks = {
            f"_word{i}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_WORDS_PER_BLOCK)
        }
        word_aggs = named_exprs(
            **{word: f"bit_or({mask})" for word, mask in masks.items()}
        )
        bloom_filter = self._keys.groupBy(*named_exprs(_block=block_index)).agg(
            *word_aggs
        )
        joined = df.join(
            F.broadcast(bloom_filter), F.expr(f"{block_index} = _block"), "left"
        )
        might_contain = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in masks.items()
        )
        conditions = (might_contain, f"({might_contain}) IS NOT TRUE")
        return tuple(joined.where(cond).drop("_block", *masks) for cond in conditions)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into matched and unmatched rows. Assumes no key is heavily skewed."""
        join_key = self._keys.columns
        if self.is_small:
            keys = F.broadcast(self._keys)
            return df.join(keys, join_key, "left_semi"), df.join(
                keys, join_key, "left_anti"
            )
        candidates, unmatched = self.sift(df)
        # Use a left join because Spark would push a semi or anti join below the Bloom filter.
        keys = self._keys.distinct().withColumn("_found", F.lit(True)).hint("merge")
        joined = candidates.join(keys, join_key, "left")
        matched, false_positives = (
            joined.where(cond).drop("_found") for cond in ("_found", "_found IS NULL")
        )
        return matched, false_positives.unionByName(unmatched)
