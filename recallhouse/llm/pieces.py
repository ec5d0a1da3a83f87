"""Encode and decode documents with a SentencePiece model, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.llm.arrays import Kernel, Ragged, map_texts, iter_text_slices
from recallhouse.llm.piece_lattice import PieceEncoder
from recallhouse.llm.piece_model import PieceModel
from recallhouse.llm.segments import TOKENIZER_BATCH_BYTES


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    Texts are not truncated, and no BOS or EOS id is added. ``lossless`` is true if decoding the ids
    reproduces the text. It is false only where the model's own normalization changes the text, such
    as turning U+2581 into a space. A null text is treated as empty and has no ids. Rows with null
    ids and duplicate rows each produce one output row. Empty input returns no rows.
    """
    model = PieceModel.load(model_path)

    def add_lossless_flag(texts: pa.Array, ids: Ragged) -> pa.Array:
        lossless = [
            model.decode(row) == text.as_py() for row, text in zip(ids.rows(), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids.to_lists(), lossless], ["piece_ids", "lossless"]
        )

    def make_kernel() -> Kernel:
        encoder = PieceEncoder(model)

        def encode(texts: pa.Array) -> pa.ChunkedArray:
            slices = list(iter_text_slices(texts))
            return pa.chunked_array(
                map(add_lossless_flag, slices, encoder.encode(slices))
            )

        return encode

    return_type = "struct<piece_ids: array<int>, lossless: boolean>"
    encoded = map_texts("text", return_type, make_kernel, TOKENIZER_BATCH_BYTES)
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id",
        "encoded.piece_ids",
        F.size("encoded.piece_ids").cast("bigint").alias("n_pieces"),
        "encoded.lossless",
    )


def decode_piece_ids(piece_ids: Column | str, model_path: str) -> Column:
    """Decode an id array to text, or null for null input. Null and out-of-range ids are skipped."""
    model = PieceModel.load(model_path)

    def decode_row(row: pa.ListScalar) -> str | None:
        if not row.is_valid:
            return None
        ids = row.values.drop_null().to_numpy().astype(np.int64)
        return model.decode(ids[(ids >= 0) & (ids < len(model.surfaces))])

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(map(decode_row, rows), pa.string())

    return F.arrow_udf(decode, "string")(piece_ids)
