"""Column functions for encoding text to SentencePiece token ids and decoding it back."""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.blocks import (
    TextBlock,
    make_arrow_udf,
    sizes_to_offsets,
    to_list_array,
    iter_chunk_ranges,
    to_struct_array,
    to_utf8_bytes,
)
from tillbook.llm.piece_model import SPACE_MARK, PieceModel
from tillbook.llm.prefix_table import PrefixTable

_IDS_TYPE = "array<int>"
_BLOCK_BYTES = 2**20
_REMEMBERED_BYTES = 2**23
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_text(
    text: Column | str, model: PieceModel, *, add_eos: bool = True
) -> Column:
    """Encode text to the same ids as the sentencepiece library, optionally appending the EOS id.

    Null is treated as an empty string and has no tokens. Texts are encoded independently, without
    truncation or a shuffle. The model is serialized with the UDF; its size depends only on the
    model file. Duplicate rows get identical results, empty DataFrames are supported, and other
    columns are ignored.
    """
    return _apply_encoder(
        text, model, lambda encoder, block: encoder.encode(block, add_eos), _IDS_TYPE
    )


def round_trip(
    text: Column | str, model: PieceModel, *, add_eos: bool = True
) -> Column:
    """Return a struct of the encoded ``ids`` and the ``text`` decoded from them.

    Uses one Python worker per task, whereas chaining ``encode_text`` and ``decode_ids`` uses two.
    """
    decoder = Decoder(model)

    def encode_and_decode(encoder: Encoder, block: TextBlock) -> pa.Array:
        ids = encoder.encode(block, add_eos)
        return to_struct_array(ids=ids, text=decoder.decode(ids))

    return _apply_encoder(
        text, model, encode_and_decode, f"ids {_IDS_TYPE}, text string"
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to the same text as the sentencepiece library.

    Control ids and nulls produce no text, and each invalid UTF-8 byte becomes U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    decoder = Decoder(model)

    def decode_batch(rows: pa.Array) -> pa.Array:
        blocks = (
            rows[start:end]
            for start, end in iter_chunk_ranges(_list_offsets(rows), _BLOCK_BYTES // 4)
        )
        return pa.concat_arrays([decoder.decode(block) for block in blocks])

    return make_arrow_udf(decode_batch, "string")(ids)


def _apply_encoder(
    text: Column | str,
    model: PieceModel,
    encode_block: Callable[[Encoder, TextBlock], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``encode_block`` with one encoder per task, streaming results one block at a time."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            for block in TextBlock.of(texts).split(_BLOCK_BYTES):
                yield encode_block(encoder, block)
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(encode_batches, return_type).asNondeterministic()(
        to_utf8_bytes(text)
    )


class Encoder:
    """Splits texts at boundaries no piece can span and encodes each distinct fragment once."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = PrefixTable(model.scores)
        self._forget()
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._spanned[pair] = True

    def encode(self, block: TextBlock, add_eos: bool) -> pa.Array:
        prefix = " " * self._model.leading_space
        normalized_texts = (text.replace(SPACE_MARK, " ") for text in block.strings())
        block = TextBlock.of([text and prefix + text for text in normalized_texts])
        is_boundary = np.ones(len(block.data) + 1, bool)
        byte_pairs = block.data[:-1].astype(np.uint16) << 8 | block.data[1:]
        is_boundary[1:-1] = ~self._spanned.take(byte_pairs)
        is_boundary[block.bounds] = True
        fragment_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(fragment_offsets), pa.py_buffer(block.data)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(fragment_offsets) - 1, buffers
        )
        fragments = fragments.dictionary_encode()
        encoded_fragments = TextBlock.of(
            self._looked_up(fragments.dictionary).take(fragments.indices)
        )

        ids = encoded_fragments.data.view(np.int32)
        row_offsets = (
            encoded_fragments.bounds[fragment_offsets.searchsorted(block.bounds)]
            // ids.itemsize
        )
        if add_eos:
            ids = np.insert(ids, row_offsets[1:], self._model.end_id)
        return to_list_array(ids, np.diff(row_offsets) + add_eos)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def _looked_up(self, distinct_fragments: pa.Array) -> pa.Array:
        """Return each fragment's ids as bytes, cached in Arrow at a quarter of a dict's memory."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        is_hit = pc.is_in(self._known, distinct_fragments)
        hits = self._known.filter(is_hit)
        hit_ids = self._known_ids.filter(is_hit)
        misses = distinct_fragments.filter(
            pc.invert(pc.is_in(distinct_fragments, hits))
        )
        miss_ids = pa.array(
            map(self._packed_ids, TextBlock.of(misses).strings()), pa.large_binary()
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, miss_ids])
        indices = pc.index_in(distinct_fragments, pa.concat_arrays([hits, misses]))
        return pa.concat_arrays([hit_ids, miss_ids]).take(indices)

    def _packed_ids(self, fragment: str) -> bytes:
        ids, vocabulary = array("i"), self._model.ids
        for token in self._table.split(fragment):
            if token in vocabulary:
                ids.append(vocabulary[token])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in token.encode())
        return ids.tobytes()


class Decoder:
    """Concatenates the pieces' bytes and strips the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._drops_space = np.zeros(len(model.surfaces), bool)
        space_prefixed_ids = [
            piece_id for piece, piece_id in model.ids.items() if piece[0] == " "
        ]
        self._drops_space[space_prefixed_ids] = model.leading_space

    def decode(self, rows: pa.Array) -> pa.Array:
        ids = rows.flatten()
        pieces = TextBlock.of(self._surfaces.take(ids))
        data, texts = pieces.data.tobytes(), []
        # A control id ends a UTF-8 sequence, even if the surrounding bytes would form a character.
        control_offsets = pieces.bounds[:-1][pieces.sizes == 0].tolist()
        for start, end in pairwise(pieces.bounds[_list_offsets(rows)].tolist()):
            if start < end:
                first_text_id = ids[
                    pieces.bounds.searchsorted(start, "right") - 1
                ].as_py()
                start += int(self._drops_space[first_text_id])
            split_offsets = control_offsets[
                bisect_left(control_offsets, start) : bisect_left(control_offsets, end)
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[a:b])
                    for a, b in pairwise([start, *split_offsets, end])
                )
            )
        return pa.array(texts, pa.string())


def _list_offsets(rows: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
