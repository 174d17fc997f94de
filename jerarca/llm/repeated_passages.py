"""Removal of passages that an earlier document holds too, byte for byte.

Every string of 50 bytes has a key, the least hash of the 16-byte strings in it. Equal
strings have equal keys, and neighbouring strings mostly share theirs. So a document
falls into short runs with one key, runs with equal keys meet in one task, and there
the 50-byte strings are sorted to find those that start in an earlier document too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.shingles import mix, running_hash, slice_hash
from jerarca.llm.tables import read, saved

LENGTH = 50
KEY_BYTES = 16
#: The filter that tells keys of a single document from the others has 2 to this power bits at most.
FILTER_BITS = 28
#: Bytes of text for which there is one task that compares runs.
TASK_BYTES = 8 << 20
#: Bytes of runs that a task compares at a time; each takes some 80 bytes of memory meanwhile.
COMPARED_BYTES = 2 << 20


def string_keys(sums: np.ndarray) -> np.ndarray:
    """The key of each ``LENGTH``-byte string of the text whose running hash is ``sums``."""
    starts = np.arange(len(sums) - KEY_BYTES)
    least, width, wanted = slice_hash(sums, starts, starts + KEY_BYTES), 1, LENGTH - KEY_BYTES + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    return mix(least)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Place and bytes of the texts long enough to repeat anything."""
    for place, text in enumerate(batch.column("text").to_pylist()):
        data = text.encode("utf-8", "replace")
        if len(data) >= LENGTH:
            yield place, np.frombuffer(data, np.uint8)


def repeated_keys(docs: DataFrame, total_bytes: int) -> np.ndarray:
    """A filter with a bit set for every key found in several documents.

    It has one or two bits for each byte of text, up to a fixed size. Keys of one
    document that share a bit with another's only cost needless comparisons later,
    as do most keys once the filter is full.
    """
    size = min(FILTER_BITS, max(16, total_bytes.bit_length()))
    ranges = min(size, max(4, (total_bytes // TASK_BYTES).bit_length()))
    within = size - ranges

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(string_keys(running_hash(data))) for _, data in _texts(batch)]
            if not found:
                continue
            keys = np.sort(np.concatenate(found))
            third = np.concatenate([[False, False], keys[2:] == keys[:-2]])[:len(keys)]
            keys = keys[~third]  # twice is enough to show that a key repeats
            bounds = np.searchsorted(keys >> np.uint64(64 - ranges), np.arange((1 << ranges) + 1))
            rest = (keys >> np.uint64(32 - ranges)).astype("<u4")
            parts = [(part, rest[a:b].tobytes()) for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([part for part, _ in parts], pa.int32()),
                                              pa.array([data for _, data in parts], pa.binary())], ["part", "keys"])

    def repeated(group: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(data, "<u4") for data in group.column("keys").to_pylist()]))
        bits = np.zeros(max(8, 1 << within), bool)
        bits[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 - within) if within else 0] = True
        return pa.table({"part": group.column("part")[:1], "bits": [np.packbits(bits).tobytes()]})

    rows = (docs.select("text").mapInArrow(listed, "part int, keys binary")
            .groupBy("part").applyInArrow(repeated, "part int, bits binary").toArrow())
    slices = np.zeros((1 << ranges, max(8, 1 << within) // 8), np.uint8)
    for part, bits in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
        slices[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return slices.reshape(-1)


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the stretches of set ``flags`` that no ``breaks`` begin within."""
    first = flags & np.concatenate([[True], ~flags[:-1] | breaks[1:]])
    last = flags & np.concatenate([~flags[1:] | breaks[1:], [True]])
    return np.flatnonzero(first), np.flatnonzero(last)


def shared_runs(docs: DataFrame, seen_twice: np.ndarray, tasks: int) -> DataFrame:
    """Runs of strings whose keys repeat, with their bytes; rows are dealt out by key.

    Where a batch holds a run of equal bytes in an earlier document, the run is
    known to be removed. It then comes without bytes, so that copies by the
    thousand don't meet in one task.
    """
    known = docs.sparkSession.sparkContext.broadcast(seen_twice)
    unused = 65 - (8 * len(seen_twice)).bit_length()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = batch.column("doc_id").to_numpy(), batch.column("digest").to_numpy()
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            texts = {}
            for place, data in _texts(batch):
                sums = running_hash(data)
                keys = string_keys(sums)
                bit = keys >> np.uint64(unused)
                flags = known.value[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                first, last = _runs(flags, np.concatenate([[True], keys[1:] != keys[:-1]]))
                if len(first):
                    texts[place] = data
                    content = slice_hash(sums, first, last + LENGTH)
                    for column, values in zip(columns, (np.full(len(first), place), first, last + LENGTH,
                                                        keys[first], content), strict=True):
                        column.append(values)
            if not texts:
                continue
            place, start, end, key, content = map(np.concatenate, columns)
            order = np.lexsort((ids[place], content, key))
            place, start, end, key, content = (column[order] for column in (place, start, end, key, content))
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])
            earliest = ids[place][np.flatnonzero(new)][np.cumsum(new) - 1]
            later = ids[place] > earliest
            # Neighbouring runs of one document that are known to go become one.
            gone = np.flatnonzero(later)
            gone = gone[np.lexsort((start[gone], place[gone]))]
            if len(gone):
                touching = np.concatenate([[True], (place[gone][1:] != place[gone][:-1])
                                           | (start[gone][1:] > end[gone][:-1])])
                heads = np.flatnonzero(touching)
                tails = np.append(heads[1:], len(gone)) - 1
                yield _run_rows(ids, digests, place[gone[heads]], start[gone[heads]], end[gone[tails]],
                                place[gone[heads]].astype(np.uint64), [None] * len(heads), tasks)
            left = np.flatnonzero(~later)
            for at in range(0, len(left), 50_000):
                some = left[at:at + 50_000]
                data = [texts[p][a:b].tobytes() for p, a, b in zip(place[some], start[some], end[some], strict=True)]
                yield _run_rows(ids, digests, place[some], start[some], end[some], key[some], data, tasks)

    return docs.select("doc_id", "digest", "text").mapInArrow(
        found, "task int, key long, doc_id long, digest long, start long, end long, data binary")


def _run_rows(ids, digests, place, start, end, key, data, tasks) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array((key % np.uint64(tasks)).astype(np.int32)), pa.array(key.view(np.int64)), pa.array(ids[place]),
         pa.array(digests[place]), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(data, pa.binary())],
        ["task", "key", "doc_id", "digest", "start", "end", "data"])


def _shares(sizes: np.ndarray, keys: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of runs, sorted by key, of about ``COMPARED_BYTES`` that leave the runs of a key together."""
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(heads[1:], len(keys))
    before = np.concatenate([[0], np.cumsum(sizes)])
    cuts, start = [], 0
    for head, end in zip(heads, ends, strict=True):
        if head > start and before[end] - before[start] > COMPARED_BYTES:
            cuts.append((start, int(head)))
            start = int(head)
    return [*cuts, (start, len(keys))]


def _found_earlier(texts: list[bytes], ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each string of the runs ``texts``: its run, its place there, and whether an earlier document holds it.

    The runs of one key may be many. They are then read in slices, several times
    over, and each time only a share of the strings is compared, picked by hash.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    slices = np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), COMPARED_BYTES)))
    slices = [*slices.tolist(), len(texts)]
    strings = sizes - LENGTH + 1
    first = np.cumsum(strings) - strings
    earlier = np.zeros(strings.sum(), bool)
    for share in range(shares := len(slices) - 1):
        found = []
        for a, b in zip(slices, slices[1:], strict=False):
            sums = running_hash(np.frombuffer(b"".join(texts[a:b]), np.uint8))
            run = np.repeat(np.arange(a, b, dtype=np.int32), strings[a:b])
            place = np.arange(first[a], first[a] + len(run))
            # Each run before this one holds LENGTH - 1 more bytes than strings.
            begin = place - first[a] + (run - a) * (LENGTH - 1)
            content = slice_hash(sums, begin, begin + LENGTH)
            mine = mix(content) % np.uint64(shares) == share if shares > 1 else slice(None)
            found.append((content[mine], run[mine], place[mine]))
        content, run, place = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(content)
        content, run, place = content[order], run[order], place[order]
        if len(content):
            new = np.concatenate([[True], (np.diff(content) != 0) | (np.diff(keys[run]) != 0)])
            heads = np.flatnonzero(new)
            earlier[place] = np.minimum.reduceat(ids[run], heads)[np.cumsum(new) - 1] < ids[run]
    run = np.repeat(np.arange(len(texts), dtype=np.int32), strings)
    return run, np.arange(len(run)) - first[run], earlier


def _earlier_strings(group: pa.Table) -> pa.Table:
    """The parts of each run that 50-byte strings of earlier documents cover."""
    columns = ["doc_id", "digest", "start", "end"]
    given = pc.is_null(group.column("data"))
    known, runs = group.filter(given).select(columns), group.filter(pc.invert(given))
    if not len(runs):
        return known
    runs = runs.take(pa.array(np.argsort(runs.column("key").to_numpy(), kind="stable")))
    keys, ids = runs.column("key").to_numpy(), runs.column("doc_id").to_numpy()
    tables = [known]
    for a, b in _shares(pc.binary_length(runs.column("data")).to_numpy(), keys):
        run, offset, earlier = _found_earlier(runs.column("data").slice(a, b - a).to_pylist(), ids[a:b], keys[a:b])
        first, last = _runs(earlier, offset == 0)
        rows = runs.select(["doc_id", "digest", "start"]).take(pa.array(a + run[first]))
        start = rows.column("start").to_numpy()
        tables.append(pa.table([rows.column(0), rows.column(1), pa.array(start + offset[first]),
                                pa.array(start + offset[last] + LENGTH)], names=columns))
    return pa.concat_tables(tables)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, starts, ends`` of what each text repeats from earlier documents."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = shared_runs(docs, repeated_keys(docs, total), max(1, -(-total // TASK_BYTES)))
    spans = runs.groupBy("task").applyInArrow(_earlier_strings, "doc_id long, digest long, start long, end long")
    return spans.groupBy("doc_id", "digest").agg(F.collect_list("start").alias("starts"),
                                                 F.collect_list("end").alias("ends"))


def _cut(text: str, starts: list[int] | None, ends: list[int] | None) -> tuple[bytes, int, int]:
    """The bytes that stay, how many go, and in how many stretches."""
    data = text.encode("utf-8", "replace")
    if starts is None:
        return data, 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    gone = np.cumsum(edges)[:-1] > 0
    first, _ = _runs(gone, np.zeros(len(gone), bool))
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), len(first)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans`` and ``kept_bytes`` to ``docs``; rows and columns stay.

    A byte goes when a string of 50 bytes that covers it also starts in a document
    with a smaller id, judged on the texts as given. Strings never reach over the
    end of a text. A NULL text counts as empty. Rows without an id lose nothing
    and take nothing from others; rows that repeat an id take nothing from each other.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    kept = docs.drop(*added)
    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(text)
    usable = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), digest.alias("digest"), text.alias("text"))
    spans = saved(repeated_spans(usable), "spans").select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("starts").alias("_starts"),
        F.col("ends").alias("_ends"))
    joined = (kept.join(spans, (F.col("doc_id") == F.col("_id")) & (digest == F.col("_digest")), "left")
              .drop("_id", "_digest"))
    names = kept.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(text or "", starts, ends) for text, starts, ends in
                    zip(*(batch.column(name).to_pylist() for name in ("text", "_starts", "_ends")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array([len(data) + gone for data, gone, _ in rows], pa.int64()),
                 pa.array([gone for _, gone, _ in rows], pa.int64()),
                 pa.array([number for _, _, number in rows], pa.int64()),
                 pa.array([data for data, _, _ in rows], pa.binary())], [*names, *added])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return joined.mapInArrow(cut, f"{schema}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What all documents repeat from earlier ones, and a digest of what is left of each."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept_bytes", 256).alias("kept_sha256"))
