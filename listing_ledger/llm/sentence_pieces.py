"""SentencePiece encoding and decoding. Token ids match the library's output for each full text."""

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, when
from sentencepiece import SentencePieceProcessor

from listing_ledger.llm.batches import flatten_lists
from listing_ledger.llm.chunk_table import (
    ENCODED_SCHEMA,
    PostProcessor,
    Segmenter,
    encode_by_chunks,
)
from listing_ledger.llm.groups import select_id_and_text
from listing_ledger.llm.workspace import Workspace

# SentencePiece's whitespace marker, which replaces spaces in pieces.
MARKER = "▁"

_INTERNAL_MARKER = re.compile(f"[^{MARKER}]{MARKER}")
# The model is a protobuf, so appended fields override earlier ones: normalizer_spec (3) { add_dummy_prefix (3): false }.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Covers extra spaces, other whitespace, a control character, a ligature and a combining accent.
_NORMALISER_PROBE = (
    " a  B\t\n\xa0\x01\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT} "
)


class SentencePieceTokenizer:
    """Tokenizer backed by a model file that is read once and sent to the executors with each task.

    Raises ``ValueError`` unless the model adds a dummy prefix, applies no other normalisation, and has no pieces
    that span a word boundary.
    """

    def __init__(self, model_file: str | Path):
        self.model = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.model)
        if any(
            map(
                _INTERNAL_MARKER.search,
                processor.id_to_piece(list(range(len(processor)))),
            )
        ):
            raise ValueError(f"{model_file} has pieces that cross white space")
        if processor.normalize(_NORMALISER_PROBE) != f" {_NORMALISER_PROBE}".replace(
            " ", MARKER
        ):
            raise ValueError(
                f"{model_file} normalises texts, or does not mark their start"
            )
        self.end_id = processor.eos_id()

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and token ``ids`` of each row, encoded without sampling and ending in the EOS id.

        Null or empty text yields only the EOS id, and long text is never truncated. Rows with a null or duplicate
        id are encoded normally. Other columns are ignored, and empty input returns an empty DataFrame.
        """
        return self._encode(documents, iter, ENCODED_SCHEMA)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, matching the library's output. Null input returns null."""
        model = self.model

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                partial(_decode, SentencePieceProcessor(model_proto=model)), batches
            )

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but also decode the ids into a ``decoded`` column within the same task."""
        model = self.model

        def with_decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=model)
            return (
                batch.append_column("decoded", _decode(processor, batch["ids"]))
                for batch in batches
            )

        return self._encode(
            documents, with_decoded, f"{ENCODED_SCHEMA}, decoded string"
        )

    def _encode(
        self, documents: DataFrame, post_processor: PostProcessor, schema: str
    ) -> DataFrame:
        text = col("text")
        # Prepend a space so the first word produces the same chunk as it would elsewhere in the text.
        prefixed = select_id_and_text(documents).withColumn(
            "text", when(text != "", concat(lit(" "), text)).otherwise("")
        )
        segmenter = partial(_load_segmenter, self.model + _DISABLE_DUMMY_PREFIX)
        return encode_by_chunks(
            Workspace(),
            prefixed,
            " " + MARKER,
            segmenter,
            self.end_id,
            post_processor,
            schema,
        )


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    values, bounds = flatten_lists(ids)
    values = values.to_numpy()
    texts = [
        processor.decode(values[start:end].tolist()) or ""
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def _load_segmenter(model: bytes) -> Segmenter:
    return partial(SentencePieceProcessor(model_proto=model).encode, num_threads=1)
