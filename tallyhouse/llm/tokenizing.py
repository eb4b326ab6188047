"""Tokenizing texts and splitting the token ids into pieces that fit a training sequence."""

import re
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from tallyhouse.llm.blocks import iter_blocks, cache_per_worker, to_utf8_bytes

ID_BYTES = 4

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_PIECE_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
# Just under two thirds of 2**20 entries, the load at which a dict would double its hash table.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_BYTES = 48
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LATIN_LETTERS}]+)([{re.escape(string.punctuation)}]*)"
)
# Synthetic text covering cases where per-word and full-text tokenization may differ.
_PROBE_TEXT = (
    "The  cat's DÉJÀ vu,\tStraße 42.\n\nIt is... (so) naïve!? x=y 東京 é the end. "
)


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into (key, piece, start, length, ids) rows.

    Only texts over `max_tokens` are split, and only the last piece can be shorter than that.
    `start` is the piece's token offset in the text, and `ids` holds its token ids as little-endian
    uint32. Null or empty text yields one piece containing only `end_id`, duplicate rows yield
    duplicate pieces, and other columns are dropped. `tokenizer_path` points to a `tokenizers` JSON
    file, which is read on the driver and sent to the executors.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession,
        Path(tokenizer_path).read_bytes(),
        lambda tokenizer_json: make_encoder(Tokenizer.from_buffer(tokenizer_json)),
    )
    key_field = StructField(key, documents.select(key).schema[0].dataType)
    schema = StructType([key_field, *StructType.fromDDL(_PIECE_SCHEMA)])
    packed_end_id = _pack_ids([end_id])
    piece_bytes = max_tokens * ID_BYTES

    def split_into_pieces(row_index: int, ids: bytes) -> Iterator[tuple]:
        for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
            piece_ids = ids[start : start + piece_bytes]
            yield row_index, piece_index, start // ID_BYTES, len(
                piece_ids
            ) // ID_BYTES, piece_ids

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = get_encoder()
            (keys, texts), row_offset = batch.columns, 0
            for block in iter_blocks(texts):
                encoded = enumerate(
                    (encode(doc) + packed_end_id for doc in block), row_offset
                )
                row_indices, *columns = zip(
                    *(piece for row in encoded for piece in split_into_pieces(*row))
                )
                arrays = [
                    keys.take(pa.array(row_indices)),
                    *map(pa.array, columns, _PIECE_TYPES),
                ]
                yield pa.record_batch(arrays, schema.names)
                row_offset += len(block)

    return (
        documents.select(key, to_utf8_bytes(text))
        .toDF("key", "text")
        .mapInArrow(tokenize_batches, schema)
    )


def make_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes text as packed token ids, without adding special tokens.

    A tokenizer that ignores case and spacing encodes a word the same way in any context, so its ids
    are cached per word, which is several times faster. Other tokenizers encode the full text.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full_text = partial(_encode, tokenizer)
    if tokenizer.normalizer and tokenizer.pre_tokenizer:
        encode_by_word = _WordTokenCache(tokenizer).of_text
        if encode_by_word(_PROBE_TEXT.encode()) == encode_full_text(
            _PROBE_TEXT.encode()
        ):
            return encode_by_word
    return encode_full_text


class _WordTokenCache(dict):
    """A lazily populated cache of packed token ids per word, which stops growing once full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._symbols = {
            ord(letter): _pre_tokenize_letter(tokenizer, letter)
            for letter in _LATIN_LETTERS
        }

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = _encode(self._tokenizer, word)
        elif (letters := match[1].lower().encode()) != word:
            ids = self[letters] + self[match[2].encode()]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(match[1].translate(self._symbols))]
            )
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_BYTES:
            self[word] = ids
        return ids


def _pre_tokenize_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(letter)
    )
    return "".join(piece for piece, _ in pieces)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
