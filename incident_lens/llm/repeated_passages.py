"""Passages that repeat across documents, by suffix arrays over shards.

Every stretch of ``length`` bytes has an anchor: the run of ``ANCHOR`` bytes in it
with the lowest hash.  Equal stretches have equal anchors, so documents can only
share stretches around anchors that they share.  The text around each shared
anchor goes to the shard of that anchor, where equal pieces count once.  A
shard sorts the suffixes of its pieces and reads from their common prefixes
which stretches are equal, and the first document that holds each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import join_groups
from .storage import new_folder, removed, saved, stored
from .suffix_array import common_prefixes, suffix_array

ANCHOR = 16
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the anchors of all stretches of ``length`` bytes, and the first stretch of each.

    Stretches that follow each other and have the same anchor share an entry.
    """
    keys, starts = [], []
    for low in range(0, len(data) - length + 1, 1 << 19):
        part = data[low:low + (1 << 19) + length - 1]
        hashed, size = part.astype(np.uint64) + np.uint64(1), 1
        while size < ANCHOR:
            hashed = hashed[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + hashed[size:]
            size *= 2
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(32)
        least, size = (hashed & ~_PLACE) | np.arange(len(hashed), dtype=np.uint64), 1
        width = length - ANCHOR + 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:len(least) - width + size], least[width - size:])
        where = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
        keys.append(hashed[where[first]].view(np.int64))
        starts.append(first + low)
    return (np.concatenate(keys), np.concatenate(starts)) if keys else (np.empty(0, np.int64), np.empty(0, np.int64))


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """The anchors of every document: their keys, the first stretch of each and, at the end, the number of stretches."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = []
                for text in part.column(2):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    keys, starts = anchors(data, length)
                    found.append((keys, np.append(starts, max(len(data) - length + 1, 0)).astype(np.int32)))
                lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, column)]).astype(np.int32), np.concatenate(column))
                         for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], names=["doc", "mark", "keys", "starts"])

    return docs.mapInArrow(find, "doc long, mark long, keys array<long>, starts array<int>")


def first_holders(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the stretches of every piece, the smallest document that holds an equal one.

    ``docs`` has the smallest document of each piece.  Returns runs of equal answers: the
    piece, the first stretch and the document.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.zeros(int(sizes.sum()) + len(pieces), np.int32)
    begins = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False  # a zero parts the pieces
    text[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int32) + 1
    array = suffix_array(text)
    apart = common_prefixes(text, array)[array] < length
    apart[0] = True
    groups = np.flatnonzero(apart)
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    # Only whole stretches take part: at the end of a piece fewer bytes are left.
    place = np.arange(len(text)) - begins[owner]
    whole = place <= sizes[owner] - length
    holder = np.where(whole, docs[owner], np.iinfo(np.int64).max)
    low = np.empty(len(text), np.int64)
    low[array] = np.repeat(np.minimum.reduceat(holder[array], groups), np.diff(np.append(groups, len(text))))
    owner, place, low = owner[whole], place[whole], low[whole]
    new = np.flatnonzero((place == 0) | np.concatenate([[True], low[1:] != low[:-1]]))
    return owner[new], place[new], low[new]


def _resolved(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``runs`` of every piece: from which stretch on which document is the first to hold it."""
    def solve(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        route, name, docs, often, text = (table.column(i) for i in range(5))
        route_of, docs = route.to_numpy(), docs.to_numpy()
        # A piece alone at its anchor has nothing to be compared with.
        new = np.concatenate([[True], route_of[1:] != route_of[:-1], [True]])
        several = ~(new[1:] & new[:-1])
        owner = np.flatnonzero(~several)
        place, low = np.zeros(len(owner), np.int64), docs[owner]
        if several.any():
            rest = np.flatnonzero(several)
            found = first_holders(text.filter(pa.array(several)).to_pylist(), docs[rest], length)
            owner, place, low = (np.concatenate(c) for c in zip((owner, place, low), (rest[found[0]], *found[1:])))
            order = np.argsort(owner, kind="stable")
            owner, place, low = owner[order], place[order], low[order]
        offsets = np.searchsorted(owner, np.arange(table.num_rows + 1)).astype(np.int32)
        runs = [pa.ListArray.from_arrays(offsets, values) for values in (place.astype(np.int32), low)]
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in (route, name, often)), *runs],
                                          names=["route", "piece_id", "often", "places", "holders"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held.append(batch)
            size += batch.column(4).nbytes
            if size < shard_bytes:
                continue
            # The pieces of the last anchor may go on in the next batch.
            route = batch.column(0).to_numpy()
            cut = int(np.searchsorted(route, route[-1]))
            if cut:
                yield solve([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
                size = held[0].column(4).nbytes * (batch.num_rows - cut) // batch.num_rows
        if held:
            yield solve(held)

    rows = pieces.repartition("route").sortWithinPartitions("route").select("route", F.xxhash64("piece").alias("piece_id"), "doc", "often", "piece")
    return rows.mapInArrow(shards, "route long, piece_id long, often long, places array<int>, holders array<long>")


def repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      crowd: int = 30_000, shard_bytes: int = 3 << 20) -> DataFrame:
    """Remove every byte of a stretch of ``length`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes, null ones empty, and stretches are judged on the
    texts as given.  Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``removed`` (the removed runs as ``first`` and ``end``, ascending) and ``kept``, the other
    bytes.  A null id counts as larger than all others; rows of the same id
    take nothing from each other.  Other columns are ignored, and an empty table gives an
    empty result.

    An anchor with more than ``crowd`` places sends its stretches one by one to
    different shards, so that no shard holds all that surrounds a common phrase.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("doc"), F.xxhash64(text).alias("mark"), text.alias("data"),
                        F.col(id_col).alias("doc_id"))
    found = _anchored(texts.filter(F.octet_length("data") >= length).select("doc", "mark", "data"), length)
    spark = docs.sparkSession
    all_anchors, shared_places = new_folder(spark, "anchors"), new_folder(spark, "places")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), all_anchors, "zstd")

    shared = saved(found.select(F.explode(F.array_distinct("keys")).alias("key")).groupBy("key")
                   .agg(F.count(F.lit(1)).alias("often")).filter("often > 1"), "shared-anchors")
    # An anchor's first stretch and how many it has, in one number: shuffled rows stay short.
    place = F.get("starts", F.col("i")).cast("long") * length + F.get("starts", F.col("i") + 1) - F.get("starts", F.col("i"))
    places = found.select("row", "starts", F.posexplode("keys").alias("i", "key")).select("row", "key", place.alias("place"))
    # One shuffle at a time: what is stored after each frees its files before the next.
    joined, rows = new_folder(spark, "joined-places"), new_folder(spark, "rows")
    own = stored(join_groups(places, shared, ["key"], F.col("often")).select("row", "key", "place", (F.col("often") > crowd).alias("crowded")),
                 joined, "zstd")
    names = stored(found.groupBy("doc", "mark").agg(F.min("row").alias("row")), rows, "zstd")
    removed(spark, all_anchors)  # the largest table, and all that is needed of it is in the places
    own = own.groupBy("row").agg(F.collect_list(F.struct("key", "place", "crowded")).alias("places"))
    own = stored(own.join(names, "row").drop("row"), shared_places, "zstd")
    removed(spark, joined)
    removed(spark, rows)

    around = texts.select("doc", "mark", "data").join(own, ["doc", "mark"]).select("doc", "mark", "data", F.explode("places").alias("at"))
    start, many = F.floor(F.col("at.place") / length).cast("int"), (F.col("at.place") % length).cast("int")
    around = around.select("doc", "mark", "data", "at.key", "at.crowded", start.alias("start"), many.alias("many"))
    single = F.when(F.col("crowded"), F.sequence("start", F.col("start") + F.col("many") - 1)).otherwise(F.array("start"))
    around = around.select("doc", "mark", "data", "key", "crowded", F.when(F.col("crowded"), 1).otherwise(F.col("many")).alias("many"), F.explode(single).alias("start"))
    around = around.select("doc", "mark", "start", F.substring("data", F.col("start") + 1, F.col("many") + length - 1).alias("piece"), "key", "crowded")
    route = F.when(F.col("crowded"), F.xxhash64("piece", "key")).otherwise(F.col("key"))
    all_pieces, holders = new_folder(spark, "pieces"), new_folder(spark, "first-holders")
    around = stored(around.select("doc", "mark", "start", "piece", "crowded", route.alias("route")), all_pieces, "zstd").withColumn("piece_id", F.xxhash64("piece"))
    removed(spark, shared_places)

    # Pieces move to their shard once and equal ones are counted there; those of crowds, which can be very many, are counted before.
    merged = F.min("doc").alias("doc"), F.sum("often").alias("often")
    pieces = around.select("route", "piece", "doc", F.lit(1).cast("long").alias("often"), "crowded")
    pieces = pieces.filter("not crowded").drop("crowded").unionByName(pieces.filter("crowded").groupBy("route", "piece").agg(*merged))
    first = stored(_resolved(pieces.repartition("route").groupBy("route", "piece").agg(*merged), length, shard_bytes), holders)
    size = F.octet_length("piece") - length + 1
    runs = join_groups(around.select("route", "piece_id", "doc", "mark", "start", size.alias("size")), first, ["route", "piece_id"], F.col("often"))
    ends = F.concat(F.slice("places", 2, F.size("places")), F.array("size"))
    runs = runs.select("doc", "mark", "start", F.explode(F.arrays_zip("places", ends.alias("ends"), "holders")).alias("run"))
    cuts = saved(runs.filter(F.col("run.holders") < F.col("doc")).select(
        "doc", "mark", (F.col("start") + F.col("run.places")).alias("first"), (F.col("start") + F.col("run.ends") + length - 1).alias("end")), "cuts", "zstd")
    removed(spark, all_pieces)
    removed(spark, holders)
    cuts = cuts.groupBy("doc", "mark").agg(F.collect_set(F.struct("first", "end")).alias("cuts"))
    return _without(texts.join(cuts, ["doc", "mark"], "left").select("doc_id", "data", "cuts"))


def _without(texts: DataFrame) -> DataFrame:
    """Merge the cuts of every text and take them out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, rows = batch.slice(i, 500), []
                for data, cuts in zip(part.column(1).to_pylist(), part.column(2)):
                    spans = []
                    if cuts.is_valid:
                        first, end = (np.asarray(c) for c in cuts.values.flatten())
                        order = np.argsort(first)
                        first, end = first[order], np.maximum.accumulate(end[order])
                        new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
                        spans = list(zip(first[new].tolist(), end[np.append(new[1:], len(first)) - 1].tolist()))
                    kept = [data[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(data)])]
                    rows.append((len(data), [{"first": a, "end": b} for a, b in spans], b"".join(kept)))
                types = pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.binary()
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                 names=["doc_id", "n_bytes", "removed", "kept"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, removed array<struct<first:long,end:long>>, kept binary")
