"""Passages that repeat across or within documents, found byte by byte and removed.

Sorting every suffix of a corpus would need many times its size in tuples.  As induced
sorting does, this sorts a sample of suffixes and induces the rest.  The sample are local
minima: in every window of ``length`` bytes the position whose following bytes have the
smallest hash.  Equal windows sample the same position, so equal windows always meet.
Sampled positions travel with a hash of the whole text that their windows cover, and are
sorted on disk and in parts.  Where that text has come before, all its windows are repeats.
Only at the borders of repeated passages are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabinsight.llm.rolling import Powers, Substrings
from tabinsight.llm.texts import text_chunks
from tabinsight.session import tidied, written_once

#: Bytes whose hash chooses a position, as a share of the window.
SAMPLED_SHARE = 0.32
#: Border runs around equal bytes that are compared in one task; more are dealt out window
#: by window.
COMPARED_TOGETHER = 1000
#: Longest run of text hashed at once; its places take the low bits of the hashes.
PIECE_BITS = 20
#: A sampled position: hash of its bytes, hash of all text its windows cover, document,
#: first window and number of windows.
RUN = np.dtype([("key", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("at", "<u4"), ("n", "<u1")])
#: A window: hash, hash of its first half, document, place.
WINDOW = np.dtype([("key", "<u8"), ("half", "<u8"), ("doc", "<i8"), ("at", "<u4")])
#: Bytes of text whose samples are sorted together.
SORTED_TOGETHER = 16 << 20
#: Numbers of rows that have no id to themselves start here, so they come after all others.
MADE_ROWS = 1 << 62


def pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, offsets, ids, places) of runs of text of bounded length; long documents are
    cut so that every window is whole in one piece."""
    ids = batch.column(0).to_numpy()
    step = (1 << PIECE_BITS) - length
    for first, last, data, offsets in text_chunks(batch, most=step):
        for a in range(0, max(len(data), 1), step):
            if len(data) <= 1 << PIECE_BITS:
                yield data, offsets, ids[first:last], np.zeros(last - first, np.int64)
                break
            part = data[a : a + step + length - 1]
            yield part, np.array([0, len(part)]), ids[first:last], np.array([a])


def sampled_runs(data: np.ndarray, offsets: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """The windows of a piece by the position they sample: hash of its bytes, hash of all
    text covered, first window, number of windows."""
    short = max(1, int(length * SAMPLED_SHARE))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.empty(0, np.int64),) * 4
    hashed = Substrings(data, powers)
    own = hashed.every(short)
    low = np.uint64((1 << PIECE_BITS) - 1)
    least = (own & ~low) | np.arange(len(own), dtype=np.uint64)
    width, wanted = 1, length - short + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if wanted > width:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    starts = np.flatnonzero(np.arange(length, len(data) + 1) <= ends[:windows])
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    sampled = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(sampled) != 0) | (np.diff(starts) != 1)]))
    n = np.diff(np.append(new, len(starts)))
    at = starts[new]
    return own[sampled[new]], hashed.hashes(at, at + n + length - 1), at, n


def dealt(rows: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Rows packed by the part their key belongs to."""
    part = (rows["key"] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rows, cuts = rows[order], np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), rows[cuts[p] : cuts[p + 1]].tobytes()


#: What is known of a run of windows: it waits for comparison, by itself or window by
#: window, or it repeats earlier text.
TOGETHER, SINGLY, REPEATED = 0, 1, 2
SPANS = "row long, span long"


def packed_spans(doc: np.ndarray, at: np.ndarray, n: np.ndarray, state: np.ndarray | int) -> pa.Table:
    """Runs of windows as (row, span); a span holds the first window, number and state."""
    span = (at.astype(np.int64) << 24) | (n.astype(np.int64) << 2) | state
    return pa.table({"row": pa.array(doc.astype(np.int64)), "span": pa.array(span, pa.int64())})


def unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans >> 24, (spans >> 2) & ((1 << 22) - 1), spans & 3


def run_spans(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """The runs of windows that repeat earlier text, and those that wait for comparison."""

    def sample(batches):
        powers = Powers()
        for batch in batches:
            found = []
            for data, offsets, ids, places in pieces(batch, length):
                key, text, at, n = sampled_runs(data, offsets, length, powers)
                rows, doc = np.empty(len(at), RUN), np.searchsorted(offsets, at, "right") - 1
                rows["key"], rows["text"], rows["doc"], rows["at"], rows["n"] = key, text, ids[doc], at - offsets[doc] + places[doc], n
                found.append(rows)
            # Of equal texts in a batch only the first is passed on, however common they are.
            rows = np.concatenate(found) if found else np.empty(0, RUN)
            order = np.lexsort((rows["at"], rows["doc"], rows["text"], rows["key"]))
            again = np.zeros(len(rows), bool)
            again[order[1:]] = (np.diff(rows["key"][order]) == 0) & (np.diff(rows["text"][order]) == 0)
            known = rows[again]
            out, known = list(dealt(rows[~again], parts)), packed_spans(known["doc"], known["at"], known["n"], REPEATED)
            n, m = len(out), len(known)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([p for p, _ in out] + (known["row"].to_numpy() % parts).tolist(), pa.int32()),
                    pa.array([b for _, b in out] + [None] * m, pa.binary()),
                    *[pa.concat_arrays([pa.nulls(n, pa.int64()), *known[c].chunks]) for c in ("row", "span")],
                ],
                ["part", "rows", "row", "span"],
            )

    def decide(table: pa.Table) -> pa.Table:
        sent = pa.compute.is_valid(table["rows"])
        known = table.filter(pa.compute.invert(sent)).select(["row", "span"])
        rows = np.concatenate([np.empty(0, RUN), *(np.frombuffer(b.as_py(), RUN) for b in table.filter(sent)["rows"])])
        if not len(rows):
            return known
        rows = rows[np.lexsort((rows["at"], rows["doc"], rows["text"], rows["key"]))]
        new_key = np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]])
        first = new_key | np.concatenate([[True], rows["text"][1:] != rows["text"][:-1]])
        again = rows[~first]
        # Different texts around equal bytes: some of their windows may still be equal.
        texts_of_key = np.add.reduceat(first.astype(np.int64), np.flatnonzero(new_key))
        texts_of_row = texts_of_key[np.cumsum(new_key) - 1]
        ask = first & (texts_of_row > 1)
        state = np.where(texts_of_row[ask] > COMPARED_TOGETHER, SINGLY, TOGETHER)
        ask = rows[ask]
        return pa.concat_tables([known, packed_spans(again["doc"], again["at"], again["n"], REPEATED), packed_spans(ask["doc"], ask["at"], ask["n"], state)])

    return texts.mapInArrow(sample, "part int, rows binary, row long, span long").groupBy("part").applyInArrow(decide, SPANS)


def repeated_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into the first of each text and the others."""
    windows = windows[np.lexsort((windows["at"], windows["doc"], windows["half"], windows["key"]))]
    new = (windows["key"][1:] != windows["key"][:-1]) | (windows["half"][1:] != windows["half"][:-1])
    first = np.concatenate([[True], new])[: len(windows)]
    return windows[first], windows[~first]


def joined_runs(windows: np.ndarray) -> pa.Table:
    """Repeated windows as spans, neighbours together."""
    windows = windows[np.lexsort((windows["at"], windows["doc"]))]
    doc, at = windows["doc"], windows["at"].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(at) != 1)])[: len(at)])
    # A span counts up to 2^22 windows.
    cuts = np.unique(np.concatenate([new, np.arange(0, len(at), 1 << 21)])).astype(np.int64)
    return packed_spans(doc[cuts], at[cuts], np.diff(np.append(cuts, len(at))), REPEATED)


def border_spans(asked: DataFrame, length: int, parts: int) -> DataFrame:
    """Compare waiting runs window by window.  ``asked``: row, text, asks (their spans).

    The text of a run goes where its sampled bytes send it.  If too many runs share those,
    each window goes where its own hash sends it, once from every batch of documents.
    """
    short = max(1, int(length * SAMPLED_SHARE))

    def send(batches):
        powers = Powers()
        for batch in batches:
            texts, alone = [], []
            for doc, text, asks in zip(*(batch.column(i) for i in range(3))):
                doc, data = doc.as_py(), np.frombuffer(text.as_buffer(), np.uint8)
                for at, n, state in zip(*(x.tolist() for x in unpacked(np.array(asks.as_py(), np.int64)))):
                    part = data[at : at + n + length - 1]
                    hashed = Substrings(part, powers)
                    if state == SINGLY:
                        rows = np.empty(n, WINDOW)
                        rows["key"], rows["half"] = hashed.every(length), hashed.every(length // 2)[:n]
                        rows["doc"], rows["at"] = doc, np.arange(at, at + n)
                        alone.append(rows)
                    else:
                        # The smallest hash in any window of the run is the one it sampled.
                        own = hashed.every(short)[n - 1 : length - short + 1]
                        texts.append((int(own.min() % np.uint64(parts)), doc, at, part.tobytes()))
            first, again = repeated_windows(np.concatenate(alone)) if alone else (np.empty(0, WINDOW),) * 2
            blobs = list(dealt(first, parts))
            known = joined_runs(again)
            p, doc, at, text = (list(x) for x in zip(*texts)) if texts else ([], [], [], [])
            p += [x for x, _ in blobs] + [d % parts for d in known["row"].to_pylist()]
            none = [None] * len(blobs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(p, pa.int32()),
                    pa.array(doc + none + known["row"].to_pylist(), pa.int64()),
                    pa.array(at + none + known["span"].to_pylist(), pa.int64()),
                    pa.array(text + [None] * (len(p) - len(text)), pa.binary()),
                    pa.array([None] * len(text) + [b for _, b in blobs] + [None] * len(known), pa.binary()),
                ],
                ["part", "row", "at", "text", "windows"],
            )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sent = table.filter(pa.compute.is_valid(table["text"]))
        blobs = table.filter(pa.compute.is_valid(table["windows"]))["windows"]
        known = table.filter(pa.compute.and_(pa.compute.is_null(table["text"]), pa.compute.is_null(table["windows"])))
        windows = [np.frombuffer(b.as_py(), WINDOW) for b in blobs]
        if sent.num_rows:
            batch = pa.RecordBatch.from_arrays([pa.array(range(sent.num_rows), pa.int64()), pa.array(sent["text"].to_pylist(), pa.binary())], ["i", "text"])
            docs, places, powers = sent["row"].to_numpy(), sent["at"].to_numpy(), Powers()
            for first, _, data, offsets in text_chunks(batch):
                hashed, half = (Substrings(data, powers).every(size) for size in (length, length // 2))
                starts = np.flatnonzero(np.arange(length, len(data) + 1) <= np.repeat(offsets[1:], np.diff(offsets))[: len(hashed)])
                row = np.searchsorted(offsets, starts, "right") - 1
                some = np.empty(len(starts), WINDOW)
                some["key"], some["half"] = hashed[starts], half[starts]
                some["doc"], some["at"] = docs[first + row], places[first + row] + starts - offsets[row]
                windows.append(some)
        _, again = repeated_windows(np.concatenate(windows)) if windows else (None, np.empty(0, WINDOW))
        return pa.concat_tables([joined_runs(again), pa.table({"row": known["row"], "span": known["at"]})])

    schema = "part int, row long, at long, text binary, windows binary"
    return asked.select("row", "text", "asks").mapInArrow(send, schema).groupBy("part").applyInArrow(compare, SPANS)


def with_rows(docs: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Give every row a number that tells it apart: row, text, and rest, which holds the id and
    the carried columns.

    The number is the id.  Where rows share an id, one of them has it; the others, and rows
    without an id, get numbers above all ids.
    """
    rest = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(f"`{c}`") for c in carried])
    texts = docs.select(rest["doc_id"].alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), rest.alias("rest"))
    # Few ids, if any, come more than once; written, Spark knows that.
    shared = written_once(texts.where("row is not null").groupBy("row").count().where("count > 1").select(F.col("row").alias("id")), "shared_ids")
    own = texts.where("row is not null").join(shared, F.col("row") == F.col("id"), "left_anti")
    others = texts.join(shared, F.col("row") == F.col("id"), "left_semi").union(texts.where("row is null"))
    others = written_once(others.orderBy("row", F.xxhash64("text")).withColumn("made", F.monotonically_increasing_id()), "rows_without_own_id")
    first = others.where("row is not null").groupBy("row").agg(F.min("made").alias("first")).select("first")
    numbered = others.join(first, F.col("made") == F.col("first"), "left")
    return own.union(numbered.select(F.when(F.col("first").isNull(), F.col("made") + MADE_ROWS).otherwise(F.col("row")).alias("row"), "text", "rest"))


@tidied
def without_repeats(docs: DataFrame, length: int = 100, carried: Sequence[str] = ()) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one.  Strings
    may overlap, never cross documents, and are judged on the input.  Returns doc_id,
    n_bytes, removed (array of start and end, in bytes, of the maximal removed runs), kept
    (the other bytes, which may no longer be whole characters) and the ``carried`` columns.
    Null texts are empty.  Every row gives one row: of rows that repeat an id one has its
    place, and the others come after all documents, like rows without an id.
    """
    if not 2 <= length <= 250:
        raise ValueError("length must be from 2 to 250")
    texts = with_rows(docs, carried)
    n_bytes = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    parts = max(1, -(-n_bytes // SORTED_TOGETHER))
    runs = written_once(run_spans(texts.select("row", "text"), length, parts), "repeated_runs")
    waiting = runs.where(F.col("span").bitwiseAND(3) != REPEATED).groupBy("row").agg(F.collect_list("span").alias("asks"))
    borders = border_spans(texts.select("row", "text").join(waiting, "row"), length, parts)
    repeated = runs.where(F.col("span").bitwiseAND(3) == REPEATED).union(borders).groupBy("row").agg(F.collect_list("span").alias("spans"))
    repeated = written_once(repeated, "repeated_spans")

    def cut(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at, n, _ = unpacked(np.sort(np.array(spans.as_py() or [], np.int64)))
                ends = np.maximum.accumulate(at + n + length - 1) if len(at) else at
                new = np.flatnonzero(np.concatenate([[True], at[1:] > ends[:-1]])[: len(at)])
                starts, ends = at[new], ends[np.append(new[1:], len(at)) - 1] if len(at) else ends
                keep = np.ones(len(data), bool)
                for a, b in zip(starts.tolist(), ends.tolist()):
                    keep[a:b] = False
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
                kept.append(data[keep].tobytes())
            runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, runs), pa.array(kept, pa.binary())], ["rest", "n_bytes", "removed", "kept"])

    marked = texts.join(repeated, "row", "left").select("rest", "text", "spans")
    run = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    schema = T.StructType([texts.schema["rest"]]).add("n_bytes", T.LongType()).add("removed", T.ArrayType(run)).add("kept", T.BinaryType())
    return marked.mapInArrow(cut, schema).select("rest.doc_id", "n_bytes", "removed", "kept", *[F.col("rest")[c].alias(c) for c in carried])
