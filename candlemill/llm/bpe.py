"""Byte-level BPE encoding and decoding of a corpus, producing the same token ids as tiktoken for the same ranks.

Encoding and decoding are both map-side. The rank file is read on the driver and broadcast. Each Python worker lazily
compiles the parts of the merge transducer that it needs and caches them across tasks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.columns import text_or_empty
from candlemill.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer, newer_characters
from candlemill.llm.tasks import (
    BoundedCache,
    iter_chunks,
    large_row_udf,
    limit_arrow_batch_size,
    cache_per_worker,
)
from candlemill.llm.transducer import MergeTransducer, decode_stream, read_ranks
from candlemill.schema import quoted

OUTPUTS = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}

_PRE_TOKEN_CACHE_MB = 24
_DECODE_BLOCK = 512


class Codec:
    """A per-worker BPE encoder and decoder."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned_chars: str = "",
    ):
        transducer = MergeTransducer(ranks)
        self._split = PreTokenizer(pattern, unassigned_chars)
        self._ids = BoundedCache(
            lambda pre_token: transducer.encode(pre_token.encode()), _PRE_TOKEN_CACHE_MB
        )
        self._tokens = defaultdict(
            "\N{REPLACEMENT CHARACTER}".encode,
            {rank: token for token, rank in ranks.items()},
        )

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._ids.__getitem__, self._split(text)))

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text."""
        return "".join(decode_stream(self._tokens, batched(ids, _DECODE_BLOCK)))


def _encode_columns(
    codec: Codec, texts: pa.Array, outputs: Sequence[str]
) -> list[pa.Array]:
    packed_ids = [codec.encode(text) for text in texts.to_pylist()]
    token_ids = [np.frombuffer(row, "<i4") for row in packed_ids]
    builders = {
        "token_ids": lambda: pa.array(token_ids, pa.list_(pa.int32())),
        "packed_ids": lambda: pa.array(packed_ids, pa.binary()),
        "decoded": lambda: pa.array(
            [codec.decode(row.tolist()) for row in token_ids], pa.string()
        ),
    }
    return [builders[name]() for name in outputs]


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    outputs: Sequence[str] = ("token_ids",),
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Tokenize the text column and replace it with the requested ``outputs``, overwriting columns of the same name:

    - ``token_ids``: the token ids of the full text, with each match of ``pattern`` encoded independently
    - ``packed_ids``: the same ids as little-endian unsigned 32-bit integers, the layout of flat token files
    - ``decoded``: the ids decoded back to text on the same worker, for round-trip checks

    Special tokens are neither added nor recognised. Null and empty texts produce no ids. Returns one row per input
    row, including duplicates, so empty input gives empty output. Letters and digits are classified as in the
    installed version of tiktoken.
    """
    if unknown := set(outputs) - OUTPUTS.keys():
        raise ValueError(
            f"unknown outputs {sorted(unknown)}; choose from {list(OUTPUTS)}"
        )
    limit_arrow_batch_size(docs.sparkSession)
    ranks = read_ranks(Path(ranks_path).read_bytes())
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, ranks, pattern, newer_characters()
    )
    passthrough_cols = docs.drop(text, *outputs).columns
    aliased_cols = (
        F.col(quoted(name)).alias(f"_{i}") for i, name in enumerate(passthrough_cols)
    )
    input_df = docs.select(*aliased_cols, text_or_empty(text).alias("text"))
    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    )
    schema = StructType([*input_df.schema[:-1], *output_fields])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, texts = batch.columns
            for chunk in iter_chunks(texts):
                columns = [col[chunk] for col in passthrough] + _encode_columns(
                    get_codec(), texts[chunk], outputs
                )
                yield pa.record_batch(columns, names=schema.names)

    return input_df.mapInArrow(encode_batches, schema).toDF(*passthrough_cols, *outputs)


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Decode an array column of token ids into ``text``, overwriting any existing column of that name.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, Codec, read_ranks(Path(ranks_path).read_bytes())
    )
    return df.withColumn(
        "text",
        large_row_udf(lambda token_ids: get_codec().decode(token_ids or ()), "string")(
            ids
        ),
    )
