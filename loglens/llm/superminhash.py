"""Near-duplicate groups by SuperMinHash signatures, banding and union-find.

1. Every text becomes its set of word shingles and a SuperMinHash signature:
   each shingle draws a random permutation of the signature's places together
   with increasing ranks, and a place keeps its lowest rank.  A text stops as
   soon as no later rank can be lower than those that it has.
2. Texts with equal sets fold into the one with the smallest id.
3. Texts that share a band of their signatures form a bucket.  The members of
   a bucket are compared, on their full sets, with one hub only.
4. What is left are pairs of which at least one is not similar to the hub.
   Such a pair can only be similar if both differ from the hub in the same
   shingles, and in enough of them.  A prefix filter over these differences
   finds all pairs for which that is possible and that no chain of links joins
   yet; they are compared too.
5. Verified links are joined to groups by union-find.

No step lists all pairs of a group, and none drops a member of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.words import SPACED, TextBlock, mix, pieces, sorted_sets
from loglens.session import new_work_dir
from loglens.sources.tables import read_table

_U = np.uint64
# Texts with 85 % in common miss each other with a chance of 1e-8, and those with
# 10 % meet with one of 4e-5, so that a passage in many texts makes few false pairs.
BANDS, ROWS = 40, 6
PIECE_BYTES = 2 << 20  # each word of a piece takes a byte per place of the signature


def superminhash(sets: np.ndarray, bounds: np.ndarray, places: int) -> np.ndarray:
    """Signatures (texts x places) of the sets ``sets[bounds[i]:bounds[i + 1]]``.

    The rank of an element in round i is i plus a random fraction, so a place
    filled in an earlier round is final; empty sets keep the highest value.
    """
    texts = len(bounds) - 1
    out = np.full(texts * places, np.iinfo(_U).max, _U)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    order: np.ndarray | None = None
    for i in range(places):
        if not len(sets):
            break
        drawn = mix(sets ^ _U(i + 1))
        place = i + (drawn % _U(places - i)).astype(np.int64)
        rank = (_U(i) << _U(56)) | (mix(drawn) >> _U(8))
        if order is not None:
            row = np.arange(len(sets))
            chosen = order[row, place]
            order[row, place] = order[:, i]
            order[:, i] = chosen
            place_now = chosen.astype(np.int64)
        else:
            place_now = place
        np.minimum.at(out, text * places + place_now, rank)
        open_texts = (out.reshape(texts, places) >= _U(i + 1) << _U(56)).any(axis=1)
        keep = open_texts[text]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (int(keep.sum()), 1))
            row = np.arange(len(order))
            order[row, place[keep]] = 0
            order[:, 0] = place[keep]
        else:
            order = order[keep]
        sets, text = sets[keep], text[keep]
    return out.reshape(texts, places)


def _text_sets(piece: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    block = TextBlock(piece.column("text"), SPACED, lower=True)
    return sorted_sets(*block.shingles(words), piece.num_rows)


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE_BYTES):
            sets, bounds = _text_sets(piece, words)
            sizes = np.diff(bounds)
            total = np.concatenate([np.zeros((2, 1), _U), np.cumsum([mix(sets), mix(~sets)], axis=1, dtype=_U)], axis=1)
            one, two = total[:, bounds[1:]] - total[:, bounds[:-1]]
            signature = superminhash(sets, bounds, BANDS * ROWS)
            bands = np.empty((piece.num_rows, BANDS), _U)
            for b in range(BANDS):
                key = np.full(piece.num_rows, b, _U)
                for r in range(ROWS):
                    key = mix(key * _U(0x9E3779B97F4A7C15) + signature[:, b * ROWS + r])
                bands[:, b] = key
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(piece.num_rows + 1) * BANDS, pa.int32()),
                                          pa.array(bands.view(np.int64).ravel()))],
                ["doc_id", "n_shingles", "one", "two", "bands"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sets, bounds = _text_sets(piece, words)
            data = [sets[i:j].tobytes() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(data, pa.binary())],
                                             ["doc", "shingles"])

    return run


def _compare(percent: int):
    """Compare each member with its hub; see the module's step 4 for ``near`` and ``far``.

    Let the hub hold h shingles, and let a member lack d of them and have a
    others.  Two members that share s of these differences have h - d - d' + s
    shingles in common and h + a + a' - s in all, which bounds s from below.
    Also, a similar text lacks few of the member's shingles.  If the member has
    more than so many that the hub has not, the two share one of the first of
    these, and what both lack of the hub need not be looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "hub_set"):
            out: dict[str, list] = {"linked": [], "near": [], "far": [], "weight": [], "most": [], "own": [], "common": []}
            for hub_set, doc_set in zip(batch.column("hub_set").to_pylist(), batch.column("shingles").to_pylist()):
                x, y = np.frombuffer(hub_set, _U), np.frombuffer(doc_set, _U)
                lacks, more = np.setdiff1d(x, y, True), np.setdiff1d(y, x, True)
                weight = percent * len(more) + 100 * len(lacks)
                spare = (100 - percent) * len(x)
                linked = weight <= spare
                own = np.concatenate([more, lacks]).view(np.int64)
                first = (100 - percent) * len(y) // 100 + 1
                top = first if len(more) >= first else len(own)
                out["linked"].append(linked)
                out["near"].append(own[: max(0, min(top, len(own) - weight // (100 + percent)))])
                need = max(1, -((spare - weight) // (100 + percent)))
                out["far"].append(own[:0] if linked else own[: min(top, len(own) - need + 1)])
                out["weight"].append(weight - spare / 2)
                out["most"].append((100 + percent) * len(own))
                out["own"].append(len(more))
                out["common"].append(len(y) - len(more))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hub"), batch.column("doc"), pa.array(out["linked"], pa.bool_()),
                 pa.array(out["near"], pa.list_(pa.int64())), pa.array(out["far"], pa.list_(pa.int64())),
                 pa.array(out["weight"], pa.float64()), pa.array(out["most"], pa.float64()),
                 pa.array(out["own"], pa.int32()), pa.array(out["common"], pa.int32())],
                ["hub", "doc", *out])

    return run


_COMPARED = ("hub bigint, doc bigint, linked boolean, near array<bigint>, far array<bigint>, "
             "weight double, most double, own int, common int")


def _groups(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all documents that are not the first of their group."""
    spark = docs.sparkSession
    equal = ["one", "two", "n_shingles"]
    folded = signed.groupBy(*equal).agg(F.min("doc_id").alias("doc"), F.max("doc_id").alias("last"), F.first("bands").alias("bands"))
    copies = signed.join(folded.where("doc < last").select(*equal, "doc"), equal).select("doc_id", "doc")

    buckets = folded.select("doc", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("high")).where("hub < high")
    pairs = buckets.join(hubs, "band").where("doc <> hub").select("hub", "doc").distinct().checkpoint()
    wanted = pairs.select(F.col("hub").alias("doc_id")).union(pairs.select("doc")).distinct()
    # The ids are stored first, so that Spark knows their size and sends them to the texts if they are few.
    path = new_work_dir(spark, "texts-to-compare")
    wanted.write.parquet(path)
    wanted, path = spark.read.parquet(path), new_work_dir(spark, "shingle-sets")
    docs.join(wanted, "doc_id").mapInArrow(_sets(words), "doc bigint, shingles binary").write.parquet(path)
    sets = spark.read.parquet(path)

    def compare(pairs: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "compared")
        hub_sets = sets.select(F.col("doc").alias("hub"), F.col("shingles").alias("hub_set"))
        pairs.join(sets, "doc").join(hub_sets, "hub").mapInArrow(_compare(percent), _COMPARED).write.parquet(path)
        return spark.read.parquet(path)

    seen = compare(pairs)
    groups = connected_components(copies.union(seen.where("linked").select("doc", "hub")))
    seen = seen.join(groups, seen.doc == groups.node, "left").withColumn("component", F.coalesce("component", "doc"))
    # Members of several hubs meet each other under the first hub that both have.
    seen = seen.join(seen.groupBy("doc").agg(F.min("hub").alias("top")), "doc")
    cols = ["hub", "doc", "component", "weight", "most", "own", "common", "top"]
    near = seen.select(*cols, F.posexplode("near").alias("place", "shingle"), F.lit(False).alias("is_far"))
    far = seen.where("not linked").select(*cols, F.posexplode("far").alias("place", "shingle"), F.lit(True))
    sides, key = near.union(far), ["hub", "shingle"]
    mixed = sides.groupBy(*key).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or("is_far").alias("any_far"),
                                     F.min("top").alias("first"), F.max("top").alias("last"))
    sides = sides.join(mixed.where("any_far and low < high and (first < last or first = hub)").select(*key), key).checkpoint()
    one, two = sides.where("not is_far").alias("one"), sides.where("is_far").alias("two")
    # The first difference that two texts share leaves them only those behind it to share.
    both = 100 + percent
    possible = f"""one.component <> two.component and (one.top <> two.top or one.top = hub)
        and one.weight + two.weight <= least(one.most - {both} * one.place, two.most - {both} * two.place)
        and {percent}L * (one.own + one.common + two.own + two.common)
            <= {both}L * (least(one.common, two.common) + greatest(0, least(one.own - one.place, two.own - two.place)))"""
    pairs = one.join(two, key).where(possible).select(
        F.least("one.doc", "two.doc").alias("hub"), F.greatest("one.doc", "two.doc").alias("doc"))
    more = compare(pairs.distinct()).where("linked").select("doc", "hub")
    return connected_components(groups.union(more))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Words are runs without ASCII white space, A-Z lower-cased.  Two documents
    are linked if their sets share at least ``percent`` of their union; links
    are confirmed on the full sets.  Returns one row per row of ``docs``:
    doc_id, n_shingles, component_id (the smallest doc_id that links reach)
    and kept (true for that document).

    A text of fewer words than a shingle is one shingle.  Empty and null texts
    have none and are never linked.  Rows that share a doc_id count as one
    document with several texts.  A row without doc_id is kept and not linked.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    path = new_work_dir(spark, "signatures")
    docs.mapInArrow(_sign(words), "doc_id bigint, n_shingles bigint, one bigint, two bigint, bands array<bigint>") \
        .write.parquet(path)
    signed = spark.read.parquet(path)
    named = signed.where("doc_id is not null and n_shingles > 0")
    groups = _groups(docs, named, words, percent)
    return (
        signed.select("doc_id", "n_shingles").join(groups, signed.doc_id == groups.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, 85 % in common."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
