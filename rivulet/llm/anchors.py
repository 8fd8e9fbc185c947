"""Brings equal passages of different documents together.

Every window of a fixed length is assigned the least hash of the short grams in
it.  Equal windows have equal least hashes, wherever they are, and neighbouring
windows mostly share theirs.  So a document falls into runs of windows with one
least hash, its anchor, and whatever repeats a window of a run is found in a
run with the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.hashing import IdFilter, mixed, sequence_hashes, sliding_minimum

#: From a text, the array whose windows are compared.
Elements = Callable[[str], np.ndarray]

SHARD_ELEMENTS = 2_000_000


def gram_hashes(elements: np.ndarray, gram: int) -> np.ndarray:
    return sequence_hashes(mixed(elements.astype(np.uint64) + np.uint64(1)), gram)


def anchored_runs(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchors, starts, stops) of the runs of a sequence: the windows of
    ``width`` grams that start at ``starts[i]`` up to, not including,
    ``stops[i]`` have one anchor."""
    least = sliding_minimum(grams, width)
    if not len(least):
        return least, np.zeros(0, int), np.zeros(0, int)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts], starts, np.append(starts[1:], len(least))


def repeated_runs(df: DataFrame, elements: Elements, window: int, gram: int, within: bool) -> tuple[DataFrame, DataFrame]:
    """The runs that may repeat a window found elsewhere, or in themselves if
    ``within``: their places (anchor, content_hash, doc_id, text_hash, start) and
    their different contents (anchor, content_hash, n, first_id, content), with
    the number of places and the smallest document of each.

    ``df`` has doc_id, text_hash and text.  ``content`` holds the run's
    elements, up to the end of its last window.  Runs whose anchor occurs once
    are left out.
    """
    width = window - gram + 1  # grams in a window

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = []
                for text in batch.column(0).slice(start, 500).to_pylist():
                    if text:
                        grams = gram_hashes(elements(text), gram)
                        own, starts, stops = anchored_runs(grams, width)
                        found.append(own)
                        if within:
                            runs = zip(own, starts.tolist(), stops.tolist(), strict=True)
                            again = [np.count_nonzero(grams[a : b + width - 1] == x) > 1 for x, a, b in runs]
                            found.append(own[np.array(again, bool)])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    counted = df.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    repeated = df.sparkSession.sparkContext.broadcast(IdFilter(counted.where(F.col("count") > 1).select("anchor")))

    def runs(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows, found, hashes, starts, contents = [], [], [], [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    if text:
                        own = elements(text)
                        anchor, first, stop = anchored_runs(gram_hashes(own, gram), width)
                        for i in np.flatnonzero(repeated.value.may_have(anchor)).tolist():
                            content = own[first[i] : stop[i] + window - 1].tobytes()
                            rows.append(row)
                            found.append(anchor[i])
                            hashes.append(xxhash.xxh3_64_intdigest(content))
                            starts.append(first[i])
                            if whole:
                                contents.append(content)
                if rows:
                    doc_id, text_hash = part.select([0, 1]).take(pa.array(rows)).columns
                    keys = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (found, hashes)]
                    rest = [pa.array(contents, pa.binary())] if whole else [text_hash, pa.array(starts, pa.int32())]
                    names = ["content"] if whole else ["text_hash", "start"]
                    yield pa.RecordBatch.from_arrays([*keys, doc_id, *rest], ["anchor", "content_hash", "doc_id", *names])

    source, keys = df.select("doc_id", "text_hash", "text"), "anchor long, content_hash long, doc_id long"
    places = source.mapInArrow(lambda batches: runs(batches, False), f"{keys}, text_hash long, start int")
    contents = (
        source.mapInArrow(lambda batches: runs(batches, True), f"{keys}, content binary")
        .groupBy("anchor", "content_hash", "content")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    )
    return places, contents.select("anchor", "content_hash", "n", "first_id", "content")


def by_shard(
    places: DataFrame, contents: DataFrame, width: int, work: Callable[[pa.Table], Iterator[tuple[int, int, int, bool]]]
) -> DataFrame:
    """(doc_id, text_hash, spans): what ``work`` finds in shards of the contents.

    A shard holds all different contents of its anchors, sorted by anchor, and
    about two million elements or one anchor.  An element takes ``width`` bytes.
    ``work`` gives (row, start, stop, later) in elements of the row's content; a
    ``later`` span only holds in documents after the first one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content_hash", "first_id"]
        for shard in _shards(batches, SHARD_ELEMENTS * width):
            found = np.array(list(work(shard)), np.int64).reshape(-1, 4)
            for begin in range(0, len(found), 100_000):
                rows, starts, stops, later = found[begin : begin + 100_000].T
                columns = [shard.column(n).take(pa.array(rows)).combine_chunks() for n in names]
                spans = [pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32)), pa.array(later > 0)]
                yield pa.RecordBatch.from_arrays([*columns, *spans], [*names, "from", "to", "later"])

    found = (
        contents.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search, "anchor long, content_hash long, first_id long, from int, to int, later boolean")
    )
    spans = places.join(found, ["anchor", "content_hash"]).where(~F.col("later") | (F.col("doc_id") > F.col("first_id")))
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("stop"))
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("spans"))


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Cuts sorted rows where an anchor ends, once the contents since the last
    cut take ``limit`` bytes."""
    waiting: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(0).to_numpy()
        upto = np.append(0, np.cumsum(pc.binary_length(batch.column(4)).to_numpy().astype(np.int64)))
        begin = 0
        for at in np.flatnonzero(np.append(anchors[0] != last, anchors[1:] != anchors[:-1])).tolist():
            if size + upto[at] - upto[begin] >= limit:
                yield _shard([*waiting, batch.slice(begin, at - begin)])
                waiting, size, begin = [], 0, at
        waiting.append(batch.slice(begin))
        size, last = size + upto[-1] - upto[begin], anchors[-1]
    if waiting:
        yield _shard(waiting)


def _shard(batches: list[pa.RecordBatch]) -> pa.Table:
    """One table with one chunk; contents may take more than 2 GB together."""
    table = pa.Table.from_batches(batches)
    return table.set_column(4, "content", table.column(4).cast(pa.large_binary())).combine_chunks()


def joined_contents(shard: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(elements, starts, sizes): the contents of a shard one after the other."""
    values = shard.column("content").chunk(0)
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    flat = np.frombuffer(values.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind)
    width = np.dtype(kind).itemsize
    return flat, (ends[:-1] - ends[0]) // width, np.diff(ends) // width


def covered(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], min(s["stop"], size)) for s in spans or ()):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(stop, joined[-1][1]))
        else:
            joined.append((start, stop))
    return joined
