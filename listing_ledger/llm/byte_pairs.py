"""Encode text with a byte-level BPE ``tokenizers`` file, producing the same ids as encoding each text in one call."""

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from listing_ledger.llm.chunk_table import (
    ENCODED_SCHEMA,
    PostProcessor,
    Segmenter,
    encode_by_chunks,
)
from listing_ledger.llm.groups import select_id_and_text
from listing_ledger.llm.workspace import Workspace

# The highest Unicode whitespace code point is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


class BytePairTokenizer:
    """A byte-level BPE tokenizer whose file is read once and shipped to the executors with the tasks.

    Raises ``ValueError`` unless the file uses the standard byte-level pre-tokenizer with no normaliser, padding,
    truncation or dropout, and no added token contains a space or strips trailing whitespace. ``id_type`` is the
    smallest little-endian NumPy dtype that fits all token ids.
    """

    def __init__(self, tokenizer_file: str | Path):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        added_tokens = config["added_tokens"]
        if (
            not _BYTE_LEVEL_PRE_TOKENIZER.items()
            <= (config["pre_tokenizer"] or {}).items()
            or any(
                (
                    config["normalizer"],
                    config["padding"],
                    config["truncation"],
                    config["model"].get("dropout"),
                )
            )
            or any(" " in token["content"] or token["rstrip"] for token in added_tokens)
        ):
            raise ValueError(f"{tokenizer_file} does not encode each word on its own")
        max_token_id = max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in added_tokens),
            ]
        )
        self.id_type = np.min_scalar_type(max_token_id).newbyteorder("<")

    def encode(
        self,
        workspace: Workspace,
        documents: DataFrame,
        eos_id: int,
        post_process: PostProcessor = iter,
        schema: str = ENCODED_SCHEMA,
    ) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``, ending in ``eos_id``. See :func:`encode_by_chunks` for details.

        No other special token is added. A null or empty text yields only the EOS id, and texts are never
        truncated. Rows with a null or duplicate id are encoded like any other. Other columns are ignored.
        """
        if not 0 <= eos_id <= np.iinfo(self.id_type).max:
            raise ValueError(
                f"the end id {eos_id} does not fit the type of the other ids"
            )
        load_segmenter = partial(_load_segmenter, self.definition)
        return encode_by_chunks(
            workspace,
            select_id_and_text(documents),
            _WHITE_SPACE,
            load_segmenter,
            eos_id,
            post_process,
            schema,
        )


def _load_segmenter(definition: str) -> Segmenter:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    return lambda chunks: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
    ]
