"""Column functions that convert between text and token ids. None of them requires a shuffle."""

from array import array
from collections.abc import Callable
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from screenforge.llm.kernels import make_slice_udf
from screenforge.llm.tokens.vocabulary import Encoder, BoundedCache, Vocabulary

_Kernel = Callable[[pa.Array], pa.Array]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array.

    Invalid UTF-8 bytes are treated as the Unicode replacement character.
    """
    return make_slice_udf(partial(_encoder, vocabulary.tables), "array<int>")(
        _to_valid_utf8(text)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    return make_slice_udf(partial(_make_decoder, vocabulary.tables), "binary")(
        ids.cast("array<int>")
    )


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the ``token_ids`` from ``encode`` with round-trip checksums. Both steps run in one worker.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256`` is the digest of the bytes that ``decode`` returns for them.
    """
    tables = vocabulary.tables

    def make_kernel() -> _Kernel:
        to_ids = _encoder(tables)
        to_bytes = _make_decoder(tables)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = to_ids(texts)
            flat_ids = ids.values.to_numpy().astype("<u4")
            packed = (
                flat_ids[start:end] for start, end in pairwise(ids.offsets.to_numpy())
            )
            digests = [
                [sha256(data).hexdigest() for data in column]
                for column in (packed, to_bytes(ids).to_pylist())
            ]
            return pa.StructArray.from_arrays(
                [ids, *digests], ["token_ids", "ids_sha256", "decoded_sha256"]
            )

        return round_trip

    return make_slice_udf(
        make_kernel, "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
    )(_to_valid_utf8(text))


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _encoder(tables: Broadcast) -> _Kernel:
    encoder = Encoder(tables)
    get_packed_ids = BoundedCache(
        lambda pre_token: array("i", encoder.encode(pre_token)).tobytes()
    ).__getitem__

    def encode_slice(texts: pa.Array) -> pa.Array:
        pre_tokens = encoder.split(texts.to_pylist())
        encoded = pa.array(list(map(get_packed_ids, pre_tokens.distinct)), pa.binary())
        _, byte_offsets, ids = encoded.take(pre_tokens.numbers).buffers()
        offsets = np.frombuffer(byte_offsets, np.int32)[pre_tokens.offsets] // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(ids, np.int32, offsets[-1])
        )

    return encode_slice


def _make_decoder(tables: Broadcast) -> _Kernel:
    token_strings, *_ = tables.value
    tokens = pa.array(
        [token and token.encode("latin-1") for token in [*token_strings, None]],
        pa.binary(),
    )

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0))
        ).astype(np.int32)
        token_bytes = tokens.take(np.minimum(flat_ids, len(tokens) - 1))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return decode_slice
