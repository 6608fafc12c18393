"""Packing documents into training sequences of bounded length, in order.

Each task reads its documents as one stream of tokens and chooses where to cut
it. A window of at most `length` tokens costs its padding plus a penalty for
what its end cuts off: nothing after a document, a little after a sentence,
more elsewhere. With f(j) the least cost up to place j,

    f(j) = penalty(j) + length - j + min of f(i) + i over j - length <= i < j

and the minimum slides along the stream in a monotone queue, so the best cuts
take time in proportion to the number of places.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.llm.byte_bpe import encode_all, load_encoding, shared_file

LENGTH = 2048
END_OF_DOCUMENT = 1
#: Penalties of a cut in padded tokens.
AFTER_SENTENCE, ELSEWHERE = 4, 24
#: Places offered inside sentences lie so many tokens apart.
STEP = 32
#: Tokens over which cuts are chosen at a time.
STREAM = 1 << 19

SCHEMA = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=4)
def _sentence_ends(encoding: tiktoken.Encoding) -> np.ndarray:
    """For every id, whether its token ends a sentence."""
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return np.array([t.strip()[-1:] in (b".", b"!", b"?") or b"\n" in t for t in tokens])


def best_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """The ends of the cheapest windows over a stream from 0 to the last
    place. Places ascend, with gaps of at most `length`; the last must be an
    end."""
    at, before = [0, *places], [0]
    sums = [0]  # f(i) + i
    queue: deque[int] = deque([0])  # indexes into `at`, with rising sums
    for j, (place, penalty) in enumerate(zip(places, penalties), 1):
        while at[queue[0]] < place - length:
            queue.popleft()
        i = queue[0]
        before.append(i)
        value = sums[i] + length + penalty
        sums.append(value)
        while sums[queue[-1]] >= value:  # ends at i, whose sum is smaller
            queue.pop()
        queue.append(j)
    ends, j = [], len(places)
    while j:
        ends.append(at[j])
        j = before[j]
    return ends[::-1]


def _tail(start: int, stop: int, length: int) -> list[int]:
    """Cut what is left at the end of a task into whole powers of two, which
    need no padding."""
    ends = []
    while start < stop:
        start += min(length, 1 << ((stop - start).bit_length() - 1))
        ends.append(start)
    return ends


class _Stream:
    """The documents of one task that are not yet in a sequence."""

    def __init__(self, length: int, sentence_ends: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, sentence_ends, first_sequence
        self.documents: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start, all tokens, rest of the ids
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def cuts(self, last: bool) -> list[int]:
        ids = np.concatenate([d[3] for d in self.documents])
        penalty = np.full(len(ids), -1, np.int64)
        penalty[STEP - 1 :: STEP] = ELSEWHERE
        penalty[self.ends_sentence[ids]] = AFTER_SENTENCE
        penalty[np.cumsum([len(d[3]) for d in self.documents]) - 1] = 0
        places = np.flatnonzero(penalty >= 0)
        ends = best_cuts((places + 1).tolist(), penalty[places].tolist(), self.length)
        if not last:
            return ends[:-8] or ends[:1]  # later documents may change the last few
        start = ends[-2] if len(ends) > 1 else 0
        return ends[:-1] + _tail(start, ends[-1], self.length)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Rows of the pieces in all sequences that are settled."""
        if not self.size:
            return
        place, ends = 0, deque(self.cuts(last))
        begin, rest = 0, deque(self.documents)
        while ends:
            doc_id, start, total, ids = rest.popleft()
            n = min(len(ids), ends[0] - place)
            yield doc_id, start, n, ids[:n].view(np.int32), total, self.sequence, place - begin
            place += n
            if n < len(ids):
                rest.appendleft((doc_id, start + n, total, ids[n:]))
            if place == ends[0]:
                ends.popleft()
                begin, self.sequence = place, self.sequence + 1
        self.documents, self.size = list(rest), self.size - place


def pack_documents(docs: DataFrame, rank_file: str, length: int = LENGTH) -> DataFrame:
    """Pack the tokens of all documents, each closed by an end token, into
    sequences of at most `length` tokens.

    Returns a row per piece: doc_id, start (tokens of the document before it),
    length, ids (its tokens), doc_tokens, sequence_id and offset (its place
    there). Every token lies in exactly one piece. A null or empty text gives its end token alone,
    repeated rows are packed once each, and other columns are ignored.
    Documents keep the order in which a task reads them; sequence ids are
    unique and ascend with it.
    """
    find = shared_file(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(find())
        stream = _Stream(length, _sentence_ends(encoding), TaskContext.get().partitionId() << 33)
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_all(batch.column("text"), encoding)):
                stream.add(doc_id, np.concatenate([ids, end]))
                if stream.size >= STREAM:
                    yield _batch(stream.pack(last=False))
        yield _batch(stream.pack(last=True))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, SCHEMA)


def _batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.list_(pa.int32()) if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """`pieces` with ids_crc32 in place of ids: the CRC-32 of a piece's ids as
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [zlib.crc32(ids.values.to_numpy().astype("<i4", copy=False)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_pydict({
                "ids_crc32" if name == "ids" else name: pa.array(digests, pa.int64()) if name == "ids" else column
                for name, column in zip(batch.schema.names, batch.columns)
            })

    return pieces.mapInArrow(run, SCHEMA.replace("ids array<int>", "ids_crc32 long"))
