"""Substring dedup: words of passages that already occurred earlier are removed.

A window is a fixed number of consecutive words of one document.  Every word is
removed that lies in a window whose word sequence also starts earlier: in a
document with a smaller id, or earlier in the same one.

Equal windows are found by recompression.  Rounds name first the runs of one
symbol, then pairs of neighbouring symbols, beginning with words; a bit of each
symbol decides whether it can be the left or the right half of a pair.  A name is
a hash of what it stands for, so all tasks give it alike and share no table of
names.  Whether two symbols merge can depend on words around them.  Each symbol
therefore carries the span of words that settled it.  Symbols whose span lies
within a window are the window's interior ones: equal windows have the same,
wherever they are.

The smallest name of two neighbouring interior symbols is the window's anchor.
Windows with the same anchor meet in one task, which compares their words by one
name for the whole window.  Neighbouring windows mostly share their anchor and
travel together, so they cost little more than their names.  Windows without two
interior symbols, as in texts that repeat one word, are their own anchor.

A task first settles repeats among its own documents and sends each distinct
window once, so a passage copied into a third of all documents is sent once per
batch.  The receiving task takes these in turns and keeps only the first place of
each window between them.  The anchors with the most windows, found on a sample
of the documents, are replaced by the window's own name; the sample only balances
the load and changes no result.

A null text has no words.  A null id ranks before all others.  Rows equal in id
and text are one document: they get the same result and do not repeat each
other.  Texts shorter than a window stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adpulse.llm.common import words_of
from adpulse.plans.tables import load

ROUNDS = 2
MAX_RUN = 31
# At most this many anchors are replaced; every other one then has a smaller share of all windows than any of these.
MAX_BUSY = 1 << 17
# Anchors are sent as one of this many parts per task, which deals them out evenly and takes fewer bytes.
PARTS_PER_TASK = 64
# Bytes of a name that are sent; the part, equal for equal windows, stands in for the last one.
NAME_BYTES = 7
MARKS = "doc long, text_key int, start int, bits int"
PLACE = [("name", np.uint64), ("doc", np.int64), ("text_key", np.int32), ("start", np.int32)]
RUN = "part int, doc long, text_key int, start int, names binary, repeated int"


def _pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names for pairs of names; the order within a pair counts."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed += (right ^ (right >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def substring_names(words: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length`` words from each position, by naming pairs in rounds."""
    size, names = 1, words
    while 2 * size <= length:
        names, size = _pair_names(names[:-size], names[size:]), 2 * size
    # The last round joins two overlapping parts.
    return names if size == length else _pair_names(names[: len(names) - (length - size)], names[length - size :])


def recompressed(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a row of words after some rounds, and the span of words (begin, end) that settled each.

    Both ends of the spans never fall from one symbol to the next.  A span that
    reaches past either end of the row depends on words that are not there.
    """
    symbols, start = words, np.arange(len(words))
    low, high = start, start + 1
    around = np.append(words, words[:1])
    for turn in range(rounds):
        # Runs of one symbol. Another word right beside a run is enough to know that it ends there.
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        behind = np.append(first[1:], len(symbols))
        ends = np.append(start[1:], len(words))
        begin, end, more = start[first], ends[behind - 1], (behind - first - 1).astype(np.uint64)
        apart = words[begin - 1] != words[ends[first] - 1], around[end] != words[start[behind - 1]]
        low, high = (
            np.where(apart[0], np.minimum(low[first], begin - 1), np.append(-1, low)[first]),
            np.where(apart[1], np.maximum(high[behind - 1], end + 1), np.append(high, len(words) + 1)[behind]),
        )
        symbols, start = np.where(more > 0, _pair_names(symbols[first], more), symbols[first]), begin
        # Pairs of a left and a right half. A symbol that stays alone does so because of the one it could have joined.
        is_left = (symbols >> np.uint64(turn)) & np.uint64(1) == 0
        joins = np.append(is_left[:-1] & ~is_left[1:], False)
        stays = ~np.append(False, joins[:-1])
        symbols = np.where(joins, _pair_names(symbols, np.roll(symbols, -1)), symbols)[stays]
        low, high = (
            np.where(is_left, low, np.append(-1, low[:-1]))[stays],
            np.where(is_left, np.append(high[1:], len(words) + 1), high)[stays],
        )
        start = start[stays]
    return symbols, low, high


def anchors_of(words: np.ndarray, at: np.ndarray, window: int, names: np.ndarray) -> np.ndarray:
    """The anchor of the windows that begin at the places ``at`` and have these names."""
    symbols, low, high = recompressed(words)
    first = np.searchsorted(low, at)
    last = np.searchsorted(high, at + window, side="right") - 1
    found = last > first
    pairs = np.append(_pair_names(symbols[:-1], symbols[1:]), np.zeros(1, np.uint64))
    anchors = names.copy()
    if found.any():
        # Every second of these is the smallest pair between a window's first and last interior symbol.
        anchors[found] = np.minimum.reduceat(pairs, np.stack([first[found], last[found]], 1).ravel())[::2]
    return anchors


def windows_of(texts: list[str | None], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, name and anchor of every window of a list of texts."""
    split = [words_of(t) for t in texts]
    lengths = np.asarray([len(w) for w in split], np.int64)
    words = np.fromiter((xxh3_64_intdigest(w) for doc in split for w in doc), np.uint64, int(lengths.sum()))
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    counts = np.maximum(0, lengths - window + 1)
    doc = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start + np.repeat(np.cumsum(lengths) - lengths, counts)
    names = substring_names(words, window)[at]
    return doc, start, names, anchors_of(words, at, window, names)


def not_first(names: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each window's name occurs at an earlier place, and where each name comes first.

    Windows come in order of place.  Rows that are one document count as one place.
    """
    _, firsts, slot = np.unique(names, return_index=True, return_inverse=True)
    first = firsts[slot]
    return (doc[first] != doc) | (start[first] != start), firsts


def _bits(flags: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    # One bit per window of a run, the first window in the lowest bit.
    at = np.arange(len(flags)) - np.repeat(run_starts, np.diff(np.append(run_starts, len(flags))))
    return np.add.reduceat(flags.astype(np.int64) << at, run_starts).astype(np.int32)


def _runs(texts: list, ids: list[int], keys: list[int], window: int, busy: np.ndarray, parts: int) -> pa.RecordBatch | None:
    order = sorted(range(len(texts)), key=lambda i: (ids[i], keys[i]))
    ids, keys = np.asarray(ids, np.int64)[order], np.asarray(keys, np.int32)[order]
    doc, start, names, anchors = windows_of([texts[i] for i in order], window)
    if not len(doc):
        return None
    same_as_last = np.append(False, (ids[1:] == ids[:-1]) & (keys[1:] == keys[:-1]))
    repeated, _ = not_first(names, np.cumsum(~same_as_last)[doc], start)
    if len(busy):
        anchors = np.where(np.isin(anchors, busy) & ~repeated, names, anchors)
    change = np.append(True, (doc[1:] != doc[:-1]) | (anchors[1:] != anchors[:-1]))
    first = np.flatnonzero(change)
    # Long runs, as in texts that repeat one word, are cut to the width of the bit field.
    inside = np.arange(len(doc)) - np.repeat(first, np.diff(np.append(first, len(doc))))
    first = np.flatnonzero(inside % MAX_RUN == 0)
    bits = _bits(repeated, first)
    lengths = np.diff(np.append(first, len(doc)))
    # Runs in which every window is settled need no names and can go to any task.
    sent = bits != (np.int64(1) << lengths) - 1
    part = np.where(sent, (anchors[first] % np.uint64(parts)).astype(np.int64), ids[doc[first]] % parts).astype(np.int32)
    offsets = np.append(0, np.cumsum(np.where(sent, lengths * NAME_BYTES, 0))).astype(np.int32)
    data = np.ascontiguousarray(names[np.repeat(sent, lengths)].view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES])
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    columns = [part, ids[doc[first]], keys[doc[first]], start[first].astype(np.int32)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), packed, pa.array(bits)], [c.split()[0] for c in RUN.split(", ")])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The window names of all runs of a table in one row, and where those of each run begin and end."""
    packed = table["names"].combine_chunks()
    packed = packed.chunk(0) if isinstance(packed, pa.ChunkedArray) else packed
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
    offsets //= NAME_BYTES
    count = int(offsets[-1])
    padded = np.zeros((count, 8), np.uint8)
    if count:
        padded[:, :NAME_BYTES] = np.frombuffer(packed.buffers()[2], np.uint8, count * NAME_BYTES).reshape(-1, NAME_BYTES)
        padded[int(offsets[0]) :, NAME_BYTES] = np.repeat(table["part"].to_numpy() % 256, np.diff(offsets))
    return padded.view(np.uint64).ravel(), offsets


def _settled(batches: list[pa.RecordBatch], firsts: np.ndarray | None) -> tuple[list[pa.RecordBatch], np.ndarray]:
    """Marks of windows that occur earlier, and the first place of each window so far.

    ``firsts`` are the first places among earlier batches of the task, one for each name.
    """
    table = pa.Table.from_batches(batches)
    doc, key, start, bits = (table[c].to_numpy() for c in ("doc", "text_key", "start", "repeated"))
    names, offsets = _unpacked(table)
    lengths, bits = np.diff(offsets), bits.copy()
    order = np.lexsort((start, key, doc))
    order = order[lengths[order] > 0]
    marks = []
    if len(order):
        sizes = lengths[order]
        first = np.cumsum(sizes) - sizes
        inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        names = names[np.repeat(offsets[order], sizes) + inside]
        d, k = doc[order], key[order]
        place = np.cumsum(np.append(True, (d[1:] != d[:-1]) | (k[1:] != k[:-1])))
        starts = np.repeat(start[order], sizes) + inside
        later, here = not_first(names, np.repeat(place, sizes), starts)
        bits[order] |= _bits(later, first)
        run = order[np.searchsorted(first, here, side="right") - 1]
        found = np.rec.fromarrays([names[here], doc[run], key[run], starts[here]], dtype=PLACE)
        if firsts is None:
            firsts = found
        else:
            both = np.concatenate([firsts, found])
            both = both[np.lexsort((both["start"], both["text_key"], both["doc"], both["name"]))]
            new = np.append(True, both["name"][1:] != both["name"][:-1])
            firsts, others = both[new], both[~new]
            # A name has one place or two here. The later one is marked, unless both are the same.
            before = both[np.flatnonzero(~new) - 1]
            others = others[(others[["doc", "text_key", "start"]] != before[["doc", "text_key", "start"]])]
            marks = [(others["doc"], others["text_key"], others["start"], np.ones(len(others), np.int32))]
    hit = np.flatnonzero(bits)
    marks.append((doc[hit], key[hit], start[hit], bits[hit]))
    columns = [m.split()[0] for m in MARKS.split(", ")]
    parts = [[pa.array(c[at : at + 100_000]) for c in m] for m in marks for at in range(0, len(m[0]), 100_000)]
    return [pa.RecordBatch.from_arrays(p, columns) for p in parts], firsts


def document_key() -> list[Column]:
    """What places a row among the documents: its id, nulls first, then a hash of its text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash("text").alias("text_key")]


def busy_anchors(docs: DataFrame, window: int, limit: int, share: int = 64) -> np.ndarray:
    """Anchors that more than about ``limit`` windows have, judged by one document in ``share``.

    If they are more than ``MAX_BUSY``, those with the most windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, counts = np.unique(windows_of(batch.column(0).to_pylist(), window)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(share)) == 0).select("text")
    counted = sample.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    most = counted.where(F.col("n") * share > limit).orderBy(F.desc("n"), "anchor").limit(MAX_BUSY)
    found = most.select("anchor").toArrow()["anchor"].to_numpy()
    return np.sort(found.astype(np.int64).view(np.uint64))


def repeated_windows(docs: DataFrame, window: int = 20, windows_per_task: int = 2_000_000, batch_chars: int = 6_000_000, windows_at_once: int = 4_000_000) -> DataFrame:
    """``doc``, ``text_key`` and ``runs`` (start and one bit per window) of the windows that occur earlier.

    A task gets about ``windows_per_task`` of them.  It reads texts of ``batch_chars``
    characters and compares ``windows_at_once`` windows at a time.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(1, round(chars / 5 / windows_per_task) + 1)
    parts = tasks * PARTS_PER_TASK
    busy = busy_anchors(docs, window, windows_per_task // 16)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held += len(row[2] or "")
                if held >= batch_chars:
                    if found := _runs([r[2] for r in rows], [r[0] for r in rows], [r[1] for r in rows], window, busy, parts):
                        yield found
                    rows, held = [], 0
        if rows and (found := _runs([r[2] for r in rows], [r[0] for r in rows], [r[1] for r in rows], window, busy, parts)):
            yield found

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, firsts = [], 0, None
        for batch in batches:
            held.append(batch)
            size += batch["names"].nbytes // NAME_BYTES
            if size >= windows_at_once:
                found, firsts = _settled(held, firsts)
                yield from found
                held, size = [], 0
        if held:
            yield from _settled(held, firsts)[0]

    sent = docs.select(*document_key(), "text").where("text IS NOT NULL").mapInArrow(send, RUN)
    settled = sent.repartition(tasks, "part").mapInArrow(settle, MARKS)
    return settled.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "bits")).alias("runs"))


def covered_words(count: int, runs: list[dict], window: int) -> np.ndarray:
    """Which of ``count`` words lie in a marked window."""
    edges = np.zeros(count + 1, np.int64)
    start = np.asarray([r["start"] for r in runs], np.int64)
    bits = np.asarray([r["bits"] for r in runs], np.int64)
    for i in range(MAX_RUN):
        begin = start[bits >> i & 1 == 1] + i
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + window, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left of each text, joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, removed, kept = [], [], []
                for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = words_of(text)
                    gone = covered_words(len(words), runs, window) if runs else np.zeros(len(words), bool)
                    counts.append(len(words))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if runs else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text", *document_key())
    joined = rows.join(repeated_windows(docs, window), ["doc", "text_key"], "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier, as a digest."""
    found = without_repeats(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
