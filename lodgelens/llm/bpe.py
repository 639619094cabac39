"""Byte-pair encoding and decoding of whole corpora, using the streaming encoder and decoder in ``transducer``.

Both directions are projections and need no shuffle. Each task holds one batch, the vocabulary and a bounded
cache of short words.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.documents import sha256, text_of, expand_struct
from lodgelens.llm.tasks import (
    to_numpy_arrays,
    make_arrow_udf,
    lengths_to_offsets,
    to_list_column,
)
from lodgelens.llm.transducer import StreamDecoder, StreamEncoder
from lodgelens.llm.vocabulary import Vocabulary

# Number of characters or ids fed to the encoder or decoder at a time. Does not affect results.
CHUNK_SIZE = 2**16


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_SIZE
) -> DataFrame:
    """Encode ``text`` into ``token_ids``, matching the ``tokenizers`` library with no special tokens added.

    A special token that appears in the text is encoded as its id. Null or empty text produces no ids.
    """
    encoder = _make_encoder(docs.sparkSession, vocabulary, chunk_chars)
    return docs.withColumn(
        "token_ids", make_arrow_udf(docs.sparkSession, encoder, "array<int>")(text_of())
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    readable: bool = False,
    chunk_ids: int = CHUNK_SIZE,
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, matching the ``tokenizers`` library with special tokens included.

    If the vocabulary file has no decoder, the output is its raw token strings joined by spaces. Pass
    ``readable`` to get the text they represent instead. Null and unknown ids are skipped, and a null list
    decodes to an empty string.
    """
    decoder = _make_decoder(docs.sparkSession, vocabulary, readable, chunk_ids)
    decode_udf = make_arrow_udf(
        docs.sparkSession, lambda ids: pa.array(decoder(ids), pa.string()), "string"
    )
    return docs.withColumn("decoded", decode_udf("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass. Adds ``token_ids``, ``n_tokens``, and digests to compare with other tools.

    ``ids_sha256`` hashes the space-separated decimal ids, and ``decoded_sha256`` hashes the decoded text.
    """
    spark = docs.sparkSession
    encoder = _make_encoder(spark, vocabulary, CHUNK_SIZE)
    decoder = _make_decoder(spark, vocabulary, False, CHUNK_SIZE)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        digests = pa.array(
            [hashlib.sha256(text.encode()).hexdigest() for text in decoder(ids)],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [ids, digests], ["token_ids", "decoded_sha256"]
        )

    round_trip_udf = make_arrow_udf(
        spark, round_trip_batch, "struct<token_ids: array<int>, decoded_sha256: string>"
    )
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": sha256(
            F.array_join(F.col("token_ids").cast("array<string>"), " ")
        ),
    }
    return expand_struct(docs, round_trip_udf(text_of())).withColumns(summary_cols)


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, chunk_size: int
) -> Callable[[pa.Array], pa.Array]:
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = StreamEncoder(broadcast_vocabulary.value)
        packed = []
        for text in texts.to_pylist():
            ends = range(chunk_size, len(text) + chunk_size, chunk_size)
            packed.append(
                b"".join(
                    encoder.feed(text[end - chunk_size : end], end >= len(text))
                    for end in ends
                )
            )
        return to_list_column(
            np.frombuffer(b"".join(packed), np.int32),
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
        )

    return encode_batch


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary, readable: bool, chunk_size: int
) -> Callable[[pa.Array], Iterator[str]]:
    use_raw_tokens = vocabulary.decodes_to_spellings and not readable
    token_table = (
        [token.encode() for token in vocabulary.spellings]
        if use_raw_tokens
        else vocabulary.token_bytes()
    )
    broadcast_table = spark.sparkContext.broadcast(token_table)

    def decode_batch(id_lists: pa.Array) -> Iterator[str]:
        decoder = StreamDecoder(broadcast_table.value, b" " if use_raw_tokens else b"")
        for ids in to_numpy_arrays(id_lists):
            ends = range(chunk_size, len(ids) + chunk_size, chunk_size)
            yield "".join(
                decoder.feed(ids[end - chunk_size : end], end >= len(ids))
                for end in ends
            )

    return decode_batch
