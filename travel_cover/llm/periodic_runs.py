"""Stretches of a text in which the same words come round again and again.

Generated or badly extracted pages repeat a phrase or a block many times. A run
is a longest possible stretch of words in which every word equals the one
`period` words earlier. Runs are found exactly, whatever their period, from the
enhanced suffix array of the words:

1. Only texts in which some 16 words recur can hold a run; others stop here.
2. The suffix array, its inverse and the common prefix of neighbours come from
   ranks of 1, 2, 4, ... words.
3. Where a run ends, two suffixes a period apart share exactly a period of words.
   They lie in one interval of the array whose depth is the period, in different
   children of it. So for each interval the suffixes i of its smaller child are
   tested: does i + depth or i - depth lie in the other child? Intervals are
   ranges of positions; no tree is built.
4. Each square found is rotated to the left as long as the words agree, which
   gives the whole run; the same stretch under a multiple of its period is
   merged with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.llm.shingles import mix, word_hashes

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words of texts that share one suffix array; a longer text has its own.
GROUP_WORDS = 1 << 15
#: Suffixes tested at once.
TESTED = 1 << 20
#: Texts in a batch of results.
ROWS = 500
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "strongest struct<start: long, length: long, period: long>, collapsed string"
)

Batches = Iterator[pa.RecordBatch]


def _with_repeats(texts: pa.Array, width: int) -> np.ndarray:
    """Whether some `width` words (a power of two) come twice in each text; now
    and then also true for a text in which they differ in case only."""
    hashes = list(word_hashes(texts))
    sizes = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), bool)
    if sizes.sum() < width:
        return out
    text = np.repeat(np.arange(len(hashes)), sizes)
    grams = np.concatenate(hashes) ^ mix(text.astype(np.uint64))
    step = 1
    while step < width:
        grams = mix(grams[:-step] * np.uint64(3) + grams[step:])
        step *= 2
    inside = text[: len(grams)] == text[width - 1 :]
    grams, text = grams[inside], text[: len(inside)][inside]
    order = np.argsort(grams)
    again = grams[order][1:] == grams[order][:-1]
    out[text[order[1:][again]]] = True
    return out


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the 1, 2, 4, ... words from each position on, until all differ."""
    levels, step = [words], 1
    while True:
        ranks = levels[-1].astype(np.int64)
        following = np.zeros(len(ranks), np.int64)
        following[:-step] = ranks[step:] + 1
        key = ranks * (len(ranks) + 2) + following
        order = np.argsort(key)
        fresh = np.empty(len(key), np.int32)
        fresh[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        levels.append(fresh)
        if fresh.max() == len(key) - 1:
            return levels
        step *= 2


def _agree(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from positions i and j on, or before them."""
    i, j = i.copy(), j.copy()
    start = i.copy()
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        if back:
            inside = np.minimum(i, j) >= step
            same = inside & (levels[level][np.where(inside, i - step, 0)] == levels[level][np.where(inside, j - step, 0)])
            i -= same * step
            j -= same * step
        else:
            same = levels[level][i] == levels[level][j]
            i += same * step
            j += same * step
    return np.abs(i - start)


def _edge(common: np.ndarray, direction: int) -> np.ndarray:
    """For each position with a value above 0 the nearest one before it (-1)
    with a value not above its own, or after it (1) with a smaller one."""
    near = np.clip(np.arange(len(common)) + direction, 0, len(common) - 1)
    active = np.flatnonzero(common > 0)
    while len(active):
        at = common[near[active]]
        active = active[at > common[active] if direction < 0 else at >= common[active]]
        near[active] = near[near[active]]
    return near


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose next word breaks the period."""
    inverse = levels[-1]
    n = len(inverse)
    suffixes = np.empty(n, np.int64)
    suffixes[inverse] = np.arange(n)
    common = np.full(n + 1, -1, np.int64)
    common[1:n] = _agree(levels, suffixes[:-1], suffixes[1:])
    low, high = _edge(common, -1), _edge(common, 1)
    nodes = np.flatnonzero(common > 0)
    left, right = nodes - low[nodes], high[nodes] - nodes
    smaller = np.minimum(left, right)
    ends = np.cumsum(smaller)
    found = [np.empty((2, 0), np.int64)]
    first = 0
    while first < len(nodes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + TESTED, "right")))
        node, size = nodes[first:last], smaller[first:last]
        in_left = left[first:last] <= right[first:last]
        begin = np.where(in_left, low[node], node)
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        i = suffixes[np.repeat(begin, size) + offset]
        depth = np.repeat(common[node], size)
        other = np.repeat(np.where(in_left, node, low[node]), size), np.repeat(np.where(in_left, high[node], node), size)
        for j in (i + depth, i - depth):
            inside = (j >= 0) & (j < n)
            place = inverse[np.where(inside, j, 0)]
            hit = inside & (place >= other[0]) & (place < other[1])
            found.append(np.stack([np.minimum(i, j)[hit], depth[hit]]))
        first = last
    return tuple(np.concatenate(found, axis=1))


def find_runs(texts: list[list[bytes]], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[np.ndarray]:
    """The runs (start, length, period) of each text's words, by start and
    period, that are `least_words` and `least_periods` periods long."""
    ids: dict[bytes, int] = {}
    sizes = [len(words) for words in texts]
    numbers = []
    for words in texts:
        numbers += [ids.setdefault(word, len(ids)) for word in words]
        numbers.append(-1)
    numbers = np.array(numbers, np.int32)
    ends = np.flatnonzero(numbers < 0)
    numbers[ends] = len(ids) + np.arange(len(ends))  # nothing agrees across the end of a text
    if len(ids) == sum(sizes):
        return [np.empty((0, 3), np.int64)] * len(texts)
    levels = _ranks(numbers)
    start, period = _squares(levels)
    stop = start + 2 * period
    start = start - _agree(levels, start, start + period, back=True)
    keep = stop - start >= np.maximum(least_words, least_periods * period)
    start, stop, period = start[keep], stop[keep], period[keep]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    fresh = np.ones(len(start), bool)  # the smallest period of each stretch
    fresh[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[fresh], stop[fresh], period[fresh]
    order = np.lexsort((period, start))
    runs = np.stack([start, stop - start, period], axis=1)[order]
    owner = np.searchsorted(ends, runs[:, 0])
    first = np.concatenate([[0], ends[:-1] + 1])
    runs[:, 0] -= first[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without the repetitions of each run's first period."""
    if not len(runs):
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _grouped(texts: list[list[bytes]]) -> Iterator[slice]:
    first = total = 0
    for i, words in enumerate(texts):
        if i > first and total + len(words) > GROUP_WORDS:
            yield slice(first, i)
            first, total = i, 0
        total += len(words)
    if texts:
        yield slice(first, len(texts))


def _runs_of_batches(least_words: int, least_periods: int) -> Callable[[Batches], Batches]:
    # A run shifted by its period overlaps itself in so many words at least.
    overlap = max(1, least_words - least_words // least_periods)
    width = 1 << (overlap.bit_length() - 1)

    def run(batches: Batches) -> Batches:
        for whole in batches:
            for low in range(0, len(whole), ROWS):
                batch = whole.slice(low, ROWS)
                words = [(t or b"").split() for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
                runs = [np.empty((0, 3), np.int64)] * len(words)
                suspects = np.flatnonzero(_with_repeats(batch.column("text"), width))
                for part in _grouped([words[i] for i in suspects]):
                    chosen = suspects[part]
                    for i, found in zip(chosen, find_runs([words[i] for i in chosen], least_words, least_periods)):
                        runs[i] = found
                listed = [[dict(zip(("start", "length", "period"), r)) for r in found.tolist()] for found in runs]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array([len(w) for w in words], pa.int64()),
                    "runs": pa.array(listed, pa.list_(RUN)),
                    "strongest": pa.array([
                        max(found, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
                        for found in listed
                    ], RUN),
                    "collapsed": pa.array(
                        [b" ".join(collapse(w, found)) for w, found in zip(words, runs)], pa.binary()
                    ).cast(pa.string()),
                })

    return run


def periodic_runs(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """(doc_id, n_words, runs, strongest, collapsed) for every row of `docs`.

    Words are runs of characters other than ASCII blanks, compared exactly.
    `runs` lists each run of at least `least_words` words and `least_periods`
    (2 or more) periods as (start, length, period), with its smallest period and
    starts counted from 0. `strongest` is the one with the most periods, ties to
    the smaller start, then period; null without runs. `collapsed` holds the
    words, joined by one blank, that do not merely repeat the first period of a
    run. A null or empty text has no words and an empty `collapsed`. Repeated
    rows are answered once each; other columns are ignored. A text takes some
    150 bytes of memory a word if it repeats itself.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_runs_of_batches(least_words, least_periods), SCHEMA)
