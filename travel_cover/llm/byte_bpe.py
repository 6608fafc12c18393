"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

Long texts are encoded piece by piece. Pieces end between a letter, digit or
underscore and a following blank or newline: no match of the split pattern
spans such a place or looks across it from the left, so the ids are those of
the whole text. For the same reason many texts can be cut into words, each with
the white space before it, and every different word encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging; part of the rank files' definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
_SAFE = re.compile(r"(?<=\w)[ \n]")
#: White space from this length on is found here, as the library's pattern gives
#: up on a run of a million.
LONG_BLANKS = 1 << 16
#: Texts whose words are compared to encode each once.
SLICE_BYTES = 1 << 22
#: White space as the split pattern's \s has it.
_BLANKS = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank on each line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at the first safe place after every `size` characters."""
    low = 0
    while len(text) - low > size:
        place = _SAFE.search(text, low + size)
        if place is None:
            break
        yield text[low : place.start()]
        low = place.start()
    yield text[low:]


def encode_parts(text: str, encoding: tiktoken.Encoding) -> Iterator[list[int]]:
    """The ids of a whole text, in parts."""
    low = 0
    if len(text) > LONG_BLANKS:
        for run in re.finditer(f"{_BLANKS}{{{LONG_BLANKS},}}", text):
            # One match of the pattern; the last blank belongs to what follows.
            end = run.end() - (run.end() < len(text))
            yield from map(encoding.encode_ordinary, pieces(text[low : run.start()]))
            yield encoding._encode_single_piece(text[run.start() : end])
            low = end
    yield from map(encoding.encode_ordinary, pieces(text[low:]))


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text as little-endian unsigned 32-bit integers."""
    return np.concatenate([np.array(part, "<u4") for part in encode_parts(text, encoding)])


@lru_cache(maxsize=4)
def _token_sizes(encoding: tiktoken.Encoding) -> np.ndarray:
    """How many bytes every token stands for."""
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def _blank_and_solid(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 text are ASCII white space, and which end a
    character that surely is none: visible ASCII or one of two bytes from
    U+00C0 on."""
    solid = (data > 32) & (data < 127)
    solid[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return (data == 32) | ((data >= 9) & (data <= 13)), solid


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of large strings and where each begins, and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _encode_words(words: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, one after the other, and how many each has. Words
    between white space are encoded as one text, whose tokens end where they do."""
    data, offsets = _buffers(words)
    blank, solid = _blank_and_solid(data)
    between = blank[offsets[:-1]] & solid[offsets[1:] - 1] & (np.diff(offsets) < LONG_BLANKS)
    joined, ends = _buffers(words.filter(pa.array(between)))
    ids = np.array(encoding.encode_ordinary(joined.tobytes().decode()), "<u4")
    counts = np.zeros(len(words), np.int64)
    counts[between] = np.diff(np.searchsorted(np.cumsum(_token_sizes(encoding)[ids]), ends, "right"))
    others = [encode(word, encoding) for word in words.filter(pa.array(~between)).to_pylist()]
    counts[~between] = [len(x) for x in others]
    out = np.empty(counts.sum(), "<u4")
    of_between = np.repeat(between, counts)
    out[of_between] = ids
    out[~of_between] = np.concatenate([np.empty(0, "<u4"), *others])
    return out, counts


def encode_all(texts: pa.Array, encoding: tiktoken.Encoding) -> Iterator[np.ndarray]:
    """The ids of each text, as `encode` gives them; null counts as empty."""
    data, offsets = _buffers(texts.cast(pa.large_string()).fill_null(""))
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        part, places = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high
        blank, solid = _blank_and_solid(part)
        first = np.zeros(len(part) + 1, bool)
        first[1:-1] = blank[1:] & solid[:-1]
        first[places] = True  # the last place ends the last word
        starts = np.flatnonzero(first)
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(part)]
        ).dictionary_encode()
        ids, counts = _encode_words(words.dictionary, encoding)
        which = words.indices.to_numpy()
        lengths = counts[which]
        ends = np.append(0, np.cumsum(lengths))
        # Each word's place among `ids`, less its place in the texts.
        shift = (np.cumsum(counts) - counts)[which] - ends[:-1]
        ids = ids[np.repeat(shift, lengths) + np.arange(ends[-1])]
        yield from np.split(ids, ends[np.searchsorted(starts, places[1:-1])])


def decode(ids: np.ndarray, encoding: tiktoken.Encoding) -> Iterator[bytes]:
    """The bytes behind the ids, in parts; ids may end inside a character."""
    for low in range(0, len(ids), PIECE_CHARS):
        yield encoding.decode_bytes(ids[low : low + PIECE_CHARS].tolist())


def shared_file(df: DataFrame, path: str) -> Callable[[], str]:
    """Send a file of bounded size to all executors; the result finds it in a
    task. It may lie where only the driver can read it."""
    df.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)
    return lambda: SparkFiles.get(name)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) with the token ids of every text; null counts as empty."""
    find = shared_file(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(find())
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [encode(text or "", encoding).astype(np.int32) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes) for every row;
    null texts count as empty, repeated rows are answered once each, and other
    columns are ignored.
    """
    find = shared_file(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(find())
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column("text"):
                ids = encode(text.as_py() or "", encoding)
                back = hashlib.sha256()
                for part in decode(ids, encoding):
                    back.update(part)
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(back.hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(decoded, pa.string()),
            })

    return _texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
