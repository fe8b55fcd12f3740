"""Removal of long byte strings that occur more than once, by a depth-limited radix sort.

Suffixes are ordered only through the first 200 bytes, most significant digit
first, and leave the sort as soon as they stand alone; those still in a group
after the last digit are exactly the repeated strings.

The first digit is content-defined: of the 32-byte strings inside a 200-byte
window, the one with the smallest hash. Equal windows share it at the same
offset, and neighbouring windows mostly share it too, so one row stands for all
windows around it. Counting these digits over the corpus drops most text at
once. Groups that fit one task are sorted there by their remaining digits. A larger
group takes another pass over all machines: rows with equal bytes are counted
together before the shuffle, and the different ones are split by the next bytes
that their windows have in common, until every group fits.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import in_slices, read_table, slices, stored
from wardlens.llm.shingles import mix

DEPTH = 200
DIGIT = 32
CHUNK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
SORTED_ROWS = 20_000  # different strings of a group that one task sorts

_A32, _B32 = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
_A64, _B64 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def string_hashes(data: np.ndarray, longest: int, wide: bool) -> dict[int, np.ndarray]:
    """Hashes of the strings of 1, 2, 4 ... ``longest`` bytes that start at each place of ``data``."""
    kind, a, b, shift = (np.uint64, _A64, _B64, np.uint64(31)) if wide else (np.uint32, _A32, _B32, np.uint32(15))
    hashes = {1: (data.astype(kind) + kind(1)) * b}
    size = 1
    while size < longest and len(hashes[size]) > size:
        left = hashes[size][:-size] * a
        left ^= left >> shift
        left += hashes[size][size:]
        left *= b
        hashes[2 * size] = left
        size *= 2
    return hashes


def first_digits(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of 200-byte windows that share their first digit.

    Returns, one entry per run: the text's number, the run's first and last
    window start, and the pair of the digit and its distance from the first window.
    """
    starts = np.cumsum([0] + [len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - DEPTH + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    order = string_hashes(data, DIGIT, wide=False)[DIGIT].astype(np.uint64) << np.uint64(32)
    order |= np.arange(len(order), dtype=np.uint64)
    width, size = DEPTH - DIGIT + 1, 1
    least = order
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    least = np.minimum(least[:len(least) - rest], least[rest:])[:n]
    text = np.searchsorted(starts, np.arange(n), "right") - 1
    whole = np.arange(n) + DEPTH <= starts[text + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new & whole)
    if not len(begin):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    edges = np.flatnonzero(np.append(new | ~whole, True))
    end = edges[np.searchsorted(edges, begin, "right")] - 1
    at = (least[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    words = data[at[:, None] + np.arange(DIGIT)].view("<u8")
    digit = np.zeros(len(at), np.uint64)
    for column in words.T:
        digit = mix(digit + column)
    return text[begin], begin - starts[text[begin]], end - starts[text[begin]], np.stack([digit.view(np.int64), at - begin], 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of windows: a, b (the text's fingerprint), digit, and first window, count and offset packed."""
    for batch in slices(batches, "text"):
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        keys = [batch.column(c).to_numpy() for c in ("a", "b")]
        start = 0
        while start < len(texts):
            stop, held = start, 0
            while stop < len(texts) and (stop == start or held + len(texts[stop]) <= CHUNK_BYTES):
                held += len(texts[stop])
                stop += 1
            text, first, last, digit = first_digits(texts[start:stop])
            if len(text):
                packed = first << 16 | (last - first) << 8 | digit[:, 1]
                yield pa.RecordBatch.from_arrays([pa.array(k[start:stop][text]) for k in keys]
                                                 + [pa.array(digit[:, 0].copy()), pa.array(packed)],
                                                 names=["a", "b", "digit", "run"])
            start = stop


# Windows of one run: their text, whether it has copies, whether many rows share the digit, the number of the first
# window, how far the digit lies behind it, and all their bytes. The digit lies between ``least`` and ``most`` bytes behind
# the start of each window.
CONTEXTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("copied", pa.bool_()), ("large", pa.bool_()), ("digit", pa.int64()),
                      ("first", pa.int64()), ("offset", pa.int32()), ("bytes", pa.binary()), ("least", pa.int32()), ("most", pa.int32())])
CONTEXT_COLUMNS = ("a long, b long, copied boolean, large boolean, digit long, first long, offset int, bytes binary, least int,"
                   " most int")


def _context_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CONTEXTS)], schema=CONTEXTS)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes behind each remaining run, a few MB at a time: a monotonous text has a run at every byte."""
    for batch in slices(batches, "text"):
        a, b, copies = (batch.column(c).to_pylist() for c in ("a", "b", "copies"))
        rows, size = [], 0
        for i, (text, runs) in enumerate(zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist())):
            data = text.encode()
            for r in runs:
                first, count = r["run"] >> 16, (r["run"] >> 8 & 255) + 1
                rows.append((a[i], b[i], copies[i] > 1, r["large"], r["digit"], first, r["run"] & 255, data[first:first + count + DEPTH - 1],
                             0, DEPTH - DIGIT))
                size += count + DEPTH
                if size > BATCH_BYTES:
                    yield _context_rows(rows)
                    rows, size = [], 0
        if rows:
            yield _context_rows(rows)


def narrowed(row: dict) -> list[tuple]:
    """A row's windows in two halves by the place of their digit, each with the next digit: the bytes that all windows
    of such a half have in common. Equal windows get into equal halves."""
    middle, found = (row["least"] + row["most"]) // 2, []
    for least, most in ((row["least"], middle), (middle + 1, row["most"])):
        last_offset = row["offset"] - (len(row["bytes"]) - DEPTH)  # of the row's last window
        high, low = min(most, row["offset"]), max(least, last_offset)
        if low > high:
            continue
        skipped = row["offset"] - high
        common = row["bytes"][row["offset"] - least:row["offset"] - most + DEPTH]
        digit = hashlib.blake2b(common, digest_size=8, key=struct.pack("<qhh", row["digit"], least, most)).digest()
        found.append((row["a"], row["b"], row["copied"], row["large"], int.from_bytes(digit, "little", signed=True), row["first"] + skipped, high,
                      row["bytes"][skipped:row["offset"] - low + DEPTH], least, most))
    return found


def _next_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "bytes"):
        rows = [half for row in batch.to_pylist() for half in narrowed(row)]
        if rows:
            yield _context_rows(rows)


def _windows(contexts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every window of the rows: its row, its start within the row's bytes, and that start in the joined bytes."""
    sizes = np.array([len(c) for c in contexts])
    counts = sizes - DEPTH + 1
    row = np.repeat(np.arange(len(contexts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, place, place + np.repeat(np.cumsum(sizes) - sizes, counts)


def in_company(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def repeated_windows(digits: np.ndarray, offsets: np.ndarray, copied: np.ndarray,
                     contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of the windows that occur more than once among whole digit groups.

    The sort goes on by three more digits, of 8, 64 and 128 bytes from the
    window's start; after each, windows that stand alone leave.
    """
    row, place, at = _windows(contexts)
    hashes = string_hashes(np.frombuffer(b"".join(contexts), np.uint8), 128, wide=True)
    group = mix(digits.view(np.uint64)[row] + (offsets[row] - place).astype(np.uint64))
    left = np.arange(len(row))
    for size, start in ((8, 0), (64, 8), (128, 72)):
        group = mix(group + hashes[size][at[left] + start])
        stay = in_company(group)
        left, group = left[stay], group[stay]
    found = copied[row]
    found[left] = True
    return row[found], place[found]


def _sorted_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte spans (a, b, start, end) covered by repeated windows, from rows sorted by digit."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        columns = {c: table[c].to_numpy() for c in ("a", "b", "digit", "first", "offset", "copied")}
        row, place = repeated_windows(columns["digit"], columns["offset"].astype(np.int64), columns["copied"],
                                      table["bytes"].to_pylist())
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(row))[:len(begin)] - 1
        start = columns["first"][row[begin]] + place[begin]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns["a"][row[begin]]), pa.array(columns["b"][row[begin]]), pa.array(start),
             pa.array(start + place[last] - place[begin] + DEPTH)], names=["a", "b", "start", "end"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches, "bytes"):
        digits = batch.column("digit").to_numpy()
        if size > BATCH_BYTES:  # the held rows end where the next digit begins
            change = np.flatnonzero(digits != held[-1].column("digit")[-1].as_py())
            if len(change):
                yield spans(pa.Table.from_batches([*held, batch.slice(0, change[0])]))
                held, size, batch = [], 0, batch.slice(change[0])
        held.append(batch)
        size += batch.column("bytes").nbytes
    if held:
        yield spans(pa.Table.from_batches(held))


def sorted_in_tasks(contexts: DataFrame) -> DataFrame:
    """a, b, start and end of repeated windows, each group of a digit being sorted in one task."""
    return contexts.repartition("digit").sortWithinPartitions("digit").mapInArrow(_sorted_through, "a long, b long, start long, end long")


def sorted_in_passes(contexts: DataFrame, most_rows: int) -> list[DataFrame]:
    """The same for groups too large for one task, by further passes over all machines.

    Each pass counts rows with equal bytes together: all their windows are
    repeated, and one of them stands for the others from then on. Groups of up to
    ``most_rows`` different rows are then sorted in one task; the rest are split by
    their next digit. A group without others leaves.
    """
    found, key = [], ["digit", "x", "y"]
    while not contexts.isEmpty():
        keyed = contexts.withColumns({"x": F.xxhash64("offset", "bytes"), "y": F.xxhash64(F.lit(7), "offset", "bytes"),
                                      "end": F.col("first") + F.octet_length("bytes")})
        counted = stored(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), "equal-rows")
        often = stored(counted.filter("n > 1").select(*key), "repeated-rows")
        found.append(keyed.select(*key, "a", "b", F.col("first").alias("start"), "end").join(often, key).select("a", "b", "start", "end"))
        # Few digits are left by now, and a group without others leaves before its bytes are sent anywhere.
        sizes = stored(counted.groupBy("digit").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), "group-sizes")
        one = F.struct("a", "b", "copied", "large", "first", "offset", "bytes", "least", "most")
        rest = keyed.join(sizes, "digit").groupBy(*key, "rows").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one"))
        rest = rest.select("digit", "rows", "one.*", (F.col("n") > 1).alias("again")).withColumn("copied", F.col("copied") | F.col("again"))
        rest = stored(rest.select("rows", *CONTEXTS.names), "different-rows")
        found.append(sorted_in_tasks(rest.filter(F.col("rows") <= most_rows).drop("rows")))
        contexts = stored(rest.filter(F.col("rows") > most_rows).drop("rows").mapInArrow(_next_digits, CONTEXT_COLUMNS), "window-contexts")
    return found


def repeated_spans(rows: DataFrame, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """a, b and spans: the byte ranges that repeated windows cover in each distinct text.

    ``rows`` holds a, b (the text's fingerprint) and text, one row per document.
    """
    runs = stored(rows.mapInArrow(_runs, "a long, b long, digit long, run long"), "window-runs")
    shared = runs.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    kept = (runs.join(shared, "digit").select("a", "b", F.struct("digit", "run", (F.col("n") > sorted_rows).alias("large")).alias("run"))
            .groupBy("a", "b").agg(F.collect_set("run").alias("runs")))
    texts = rows.join(kept, ["a", "b"]).groupBy("a", "b").agg(
        F.first("text").alias("text"), F.first("runs").alias("runs"), F.count(F.lit(1)).alias("copies"))
    contexts = stored(texts.mapInArrow(_contexts, CONTEXT_COLUMNS), "window-contexts")
    found = sorted_in_tasks(contexts.filter("NOT large"))
    for more in sorted_in_passes(contexts.filter("large"), sorted_rows):
        found = found.unionByName(more)
    return found.groupBy("a", "b").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_spans(text: str | None, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes before, bytes removed, removed runs, and the bytes that stay; touching spans make one run."""
    data = (text or "").encode()
    kept, done, runs, removed = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
            removed += end - start
        else:
            removed += max(0, end - done)
        done = max(done, end)
    return len(data), removed, runs, b"".join([*kept, data[done:]])


def with_unique_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (bytes) of every whole text.

    Every byte covered by a 200-byte string that also starts elsewhere, in the
    same document or another, is removed; strings are judged on the input and
    never cross documents. A null text counts as empty; repeated rows repeat
    each other's text. What stays may cut a character in two, so it is binary.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"),
                       F.col(text).alias("text"))
    spans = repeated_spans(rows.select("a", "b", "text"), sorted_rows)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [without_spans(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
        columns = list(zip(*found))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]],
                                           pa.array(columns[3], pa.binary())],
                                          names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, ["a", "b"], "left").select("doc_id", "text", "spans").mapInArrow(
        in_slices(cut, "text"), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much repeated text every document of ``documents`` loses, with a fingerprint of what stays."""
    return with_unique_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
