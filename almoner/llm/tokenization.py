"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import struct
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import batched, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almoner.llm.frames import sanitize_text
from almoner.llm.tasks import map_texts
from almoner.llm.vocabularies import resolve_vocabulary_path
from almoner.llm.words import concat_text_bytes

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 80 << 20
_ENTRY_BYTES = 128
_TEXT_BATCH_SIZE = 512
# Latin-1 letters remain letters when lowercased. Others may not: U+0130 gains a combining dot that merges with trailing punctuation.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
# Covers every kind of whitespace, uppercase letters and trailing punctuation alongside tokenizer edge cases.
_PROBE_TEXT = f" It's  2024,\tΟΔΟΣ Été. \u0301x\r\n\n(a)\x0b-\x0c- 1 2 's 東京   Unheardofness END{_TRAILING_PUNCTUATION} "


def tokenize_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, token_ids``. ``tokenizer`` names a ``tokenizers`` definition file. Ids are
    packed into one binary value as little-endian uint32, and ``start`` is the chunk's token offset in the document.
    A null or empty text yields only ``end_id``. Rows are tokenized independently, regardless of ``doc_id``; other
    columns are ignored.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        resolve_vocabulary_path(tokenizer).read_text("utf-8")
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()
    chunk_bytes = max_length * ID_TYPE.itemsize

    def encode_chunks(texts: pa.Array) -> pa.Array:
        encoded = (ids + end_token for ids in _get_encoder(definition.value)(texts))
        chunks = [
            [ids[pos : pos + chunk_bytes] for pos in range(0, len(ids), chunk_bytes)]
            for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    exploded = F.posexplode_outer(
        map_texts(spark, encode_chunks, "array<binary>", sanitize_text())
    ).alias("piece", "token_ids")
    start = F.col("piece").cast("long") * max_length
    length = (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    chunked = documents.select("doc_id", "text").select("doc_id", exploded)
    return chunked.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


class _WordEncoder:
    """Word-level encoder for tokenizers that lowercase text and pre-tokenize on whitespace and punctuation.

    Caches the token ids of recently seen words so that most words bypass the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._ids: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stem_ids, punctuation_ids = (
            self._ids_of(part) for part in _split_trailing_punctuation(words.dictionary)
        )
        encoded_words = pc.binary_join_element_wise(
            stem_ids, punctuation_ids, b""
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
        ).to_pylist()

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        if self._bytes > _CACHE_BYTES:
            self._ids, self._bytes = {}, 0
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokenize_word = self._tokenizer.model.tokenize
        fallback_words = []
        for word in filterfalse(self._ids.__contains__, distinct):
            self._bytes += _ENTRY_BYTES + 4 * len(word)
            if (
                word.isascii() and word.isalpha()
            ):  # No further normalization or pre-tokenization is needed.
                self._ids[word] = _pack_ids([token.id for token in tokenize_word(word)])
            else:
                fallback_words.append(word)
        self._ids.update(zip(fallback_words, _encode(self._tokenizer, fallback_words)))
        return pa.array(list(map(self._ids.__getitem__, distinct)), pa.binary()).take(
            parts.indices
        )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split Latin-1 words into an ASCII-lowercased stem and trailing punctuation. Other words are left unchanged."""
    trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    stems = pc.if_else(
        pc.match_substring_regex(trimmed, _LATIN_WORD), pc.ascii_lower(trimmed), words
    )
    data, bounds = concat_text_bytes(words)
    offsets = np.repeat(bounds, 2)[:-1]
    offsets[1::2] += pc.binary_length(stems).to_numpy()
    parts = pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return stems, parts[1::2]


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return [
        _pack_ids(encoding.ids)
        for batch in batched(texts, _TEXT_BATCH_SIZE)
        for encoding in encode(batch)
    ]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Return the worker's cached encoder: word-level if it matches the tokenizer on probe texts, else full-text."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_by_word = _WordEncoder(tokenizer).encode
    probes = [
        _PROBE_TEXT,
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    if encode_by_word(pa.array(probes)) == _encode(tokenizer, probes):
        return encode_by_word
    return lambda texts: _encode(tokenizer, texts.to_pylist())
