"""Near-duplicate documents by word shingles, found with an LSH forest and confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from docketlens.llm.bpe import slices
from docketlens.llm.components import connected_components
from docketlens.llm.storage import stored
from docketlens.llm.words import Words, mix, sequence_hashes

#: Sorted orders of the forest, and hash values that each order can look at.
TREES, DEPTH = 20, 5
#: Hash values that rows of one crowd share in an order.
CROWD = 3
#: Rows of a crowd that one task compares with as many others.
BLOCK = 512
#: Sketch values of two sets that must agree for their texts to be compared. Sets that overlap by four fifths have fewer
#: in common once in 3 billion pairs.
LIKELY = 60
_FACTORS = np.random.default_rng(7).integers(1, 2**31, (TREES * DEPTH, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted hashes, one row after another, and their number per row.

    A row with fewer words than a shingle has all its words as its only shingle, a row without words none. A-Z count
    as a-z. A hash keeps all bits but those that tell the column's rows apart.
    """
    words = Words(column, lower=True)
    rows, count = len(column), np.diff(words.first)
    at, hashes = words.sequences(size)
    row = words.row[at]
    short = np.flatnonzero((count > 0) & (count < size))
    for n in range(1, size):
        some = short[count[short] == n]
        if len(some):
            hashes = np.concatenate((hashes, sequence_hashes(words.hash, n)[words.first[some]]))
            row = np.concatenate((row, some))
    bits = np.uint64(max(1, int(rows).bit_length()))
    keys = np.unique(row.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> bits)
    sizes = np.bincount((keys >> (np.uint64(64) - bits)).astype(np.int64), minlength=rows)
    return keys << bits, sizes


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values two sketches have in common; a byte holds four values of two bits."""
    differ = a ^ b
    return TREES * DEPTH - np.bitwise_count((differ | differ >> 1) & 0x55).sum(axis=-1, dtype=np.int64)


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """doc_id with the size of its shingle set, a 128-bit fingerprint of the set, its MinHash signature and a sketch of it.

    The sketch keeps the last two bits of each hash value.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # Fixed-width hashes, whatever the number of rows beside it, make equal sets equal.
            hashes, sizes = shingle_sets(batch["text"], size)
            hashes &= ~np.uint64(2**24 - 1)
            full = np.flatnonzero(sizes)
            start = (np.cumsum(sizes) - sizes)[full]
            prints, signature = np.zeros((2, len(sizes)), np.int64), np.zeros((len(sizes), TREES * DEPTH), ">u4")
            if len(full):
                for i, factor in enumerate((np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))):
                    mixed = (hashes ^ hashes >> np.uint64(32)) * factor
                    prints[i, full] = np.add.reduceat((mixed ^ mixed >> np.uint64(29)) * factor, start).view(np.int64)
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, (a, b) in enumerate(_FACTORS):
                    mixed = low * a
                    mixed ^= mixed >> np.uint32(15)
                    signature[full, k] = np.minimum.reduceat(mixed * b, start)
            last = (signature & 3).astype(np.uint8).reshape(len(sizes), -1, 4)
            data = [pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (signature, (last << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=2, dtype=np.uint8))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), *map(pa.array, prints), *data], ["doc_id", "n_shingles", "f1", "f2", "signature", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, f1 long, f2 long, signature binary, sketch binary")


def _neighbours(sets: DataFrame, reach: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, that stand side by side in a sorted order, share its first hash value and have likely sketches.

    Where more rows share an order's first three values than are compared there, each of them is also returned as a, with
    the crowd it belongs to as crowd, its sketch and no b. Two sets that overlap by four fifths share three such values in
    one of the orders at least, but for one pair in 1.7 million.

    An order sorts by hash values one after another, so neighbours are those with the longest common prefix: where many
    signatures agree the order looks deeper, elsewhere one value is enough. Orders are cut into ranges of equal size,
    however common a prefix is; the last rows of a range are compared with the first of the next one in the other orders.
    """
    width = 4 * DEPTH
    trees = sets.select("doc_id", "sketch", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(t.alias("tree"), F.substring("signature", t * width + 1, F.lit(width)).alias("prefix")))).alias("t"))
    trees = trees.select("t.tree", "t.prefix", "doc_id", "sketch").repartitionByRange("tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, before = ["a", "b", "crowd", "sketch"], None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sketch = batch["doc_id"].to_numpy(zero_copy_only=False), _sketches(batch["sketch"])
            values = np.frombuffer(b"".join(batch["prefix"].to_pylist()), ">u4").reshape(-1, DEPTH).astype(np.uint64)
            place = batch["tree"].to_numpy(zero_copy_only=False).astype(np.uint64) << np.uint64(32) | values[:, 0]
            crowd = mix(place)
            for k in range(1, CROWD):
                crowd = mix(crowd ^ values[:, k])
            start = np.concatenate(([0], np.flatnonzero(np.diff(crowd)) + 1))
            length = np.diff(np.append(start, len(crowd)))
            many = length > reach + 1
            # These may go on in the batches before and after.
            many[[0, -1]] = True
            many = pa.array(np.repeat(many, length))
            rows = [batch["doc_id"], pa.nulls(len(ids), batch["doc_id"].type), pa.array(crowd.view(np.int64)), batch["sketch"]]
            yield pa.RecordBatch.from_arrays([x.filter(many) for x in rows], names)
            if before is not None:
                ids, place, sketch = (np.concatenate(x) for x in zip(before, (ids, place, sketch)))
            a, b = [], []
            for step in range(1, reach + 1):
                near = np.flatnonzero(place[step:] == place[:-step])
                near = near[_agreeing(sketch[near], sketch[near + step]) >= LIKELY]
                a.append(ids[near]), b.append(ids[near + step])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.binary())], names)
            before = ids[-reach:], place[-reach:], sketch[-reach:]

    kind = sets.schema["doc_id"].dataType.simpleString()
    return trees.mapInArrow(compare, f"a {kind}, b {kind}, crowd long, sketch binary").where("a < b or crowd is not null").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets overlap by percent of their union at least."""
    texts = docs.select("doc_id", "text")
    both = (
        pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
        .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices([whole], "text_a"):
                n = batch.num_rows
                # The sets of a pair get the same row bits, so that their hashes are comparable.
                left, l_size = shingle_sets(batch["text_a"], size)
                right, r_size = shingle_sets(batch["text_b"], size)
                bits = np.uint64(max(1, n.bit_length()))
                row = [np.repeat(np.arange(n, dtype=np.uint64), x) << (np.uint64(64) - bits) for x in (l_size, r_size)]
                shared = np.intersect1d(left >> bits | row[0], right >> bits | row[1], assume_unique=True)
                common = np.bincount((shared >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)
                linked = (100 * common >= percent * (l_size + r_size - common)) & (common > 0)
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    return both.mapInArrow(confirm, pairs.schema)


def _crowd_links(cells: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the components of rows that share a cell, enough to connect all that are linked there."""

    def link(table: pa.Table) -> pa.Table:
        n = table.num_rows
        hashes, sizes = shingle_sets(table["text"], size)
        _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[which]
        order = np.argsort(column, kind="stable")
        row, column = np.repeat(np.arange(n), sizes)[order], column[order]
        common, width = np.zeros((n, n), np.int64), 4096
        for at in range(0, int(column.max(initial=-1)) + 1, width):
            part = slice(*np.searchsorted(column, (at, at + width)))
            has = np.zeros((n, width), np.float32)
            has[row[part], column[part] - at] = 1
            common += (has @ has.T).astype(np.int64)
        linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
        component = table["component"].combine_chunks()
        known = component.dictionary_encode().indices.to_numpy()
        linked |= known[:, None] == known
        label, before = np.arange(n), None
        while not np.array_equal(label, before):
            label, before = np.where(linked, label, n).min(axis=1), label
        new = np.flatnonzero(known != known[label])
        return pa.table([component.take(pa.array(new)), component.take(pa.array(label[new]))], ["a", "b"])

    kind = cells.schema["component"].dataType.simpleString()
    return cells.join(docs.select("doc_id", "text"), "doc_id").groupBy("crowd", "i", "k").applyInArrow(link, f"a {kind}, b {kind}")


def _likely(cells: DataFrame) -> DataFrame:
    """The rows (crowd, doc_id) that have a likely partner of another component in a cell."""

    def look(table: pa.Table) -> pa.Table:
        sketch, component = _sketches(table["sketch"]), table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        some = [((_agreeing(sketch[i], sketch) >= LIKELY) & (component != component[i])).any() for i in range(len(sketch))]
        return table.select(["crowd", "doc_id"]).filter(pa.array(some, pa.bool_()))

    kind = cells.schema["doc_id"].dataType.simpleString()
    return cells.groupBy("crowd", "i", "k").applyInArrow(look, f"crowd long, doc_id {kind}").distinct()


def _cells(rows: DataFrame, largest: bool) -> DataFrame:
    """rows (crowd, doc_id, top, ...) with the cells (i, k) of their crowd in which each is compared.

    With largest, every row of the largest component (top) meets every other row, else all rows meet one another.
    """
    sizes = rows.groupBy("crowd").agg(*(F.ceil(F.count_if(x) / BLOCK).alias(name) for x, name in ((~F.col("top"), "_rest"), (F.col("top"), "_top"), (F.lit(True), "_all"))))
    top = F.col("top")
    own, other = (F.when(top, F.col("_top")).otherwise(F.col("_rest")), F.when(top, F.col("_rest")).otherwise(F.col("_top"))) if largest else (F.col("_all"), F.col("_all"))
    placed = rows.join(sizes, "crowd").where(other > 0).withColumn("_own", F.pmod(F.xxhash64("doc_id"), own)).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), other - 1)))
    swap = top if largest else F.col("_own") > F.col("_other")
    return placed.select(*rows.columns, F.when(swap, F.col("_other")).otherwise(F.col("_own")).alias("i"), F.when(swap, F.col("_own")).otherwise(F.col("_other")).alias("k"))


def _with_crowds(groups: DataFrame, crowds: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """groups, joined further by all links between rows (crowd, doc_id, sketch) of one crowd.

    Rows of one component need no comparison. The others are first compared with the largest component of their crowd,
    which holds the source of separately edited copies, then those that are still apart with each other. Large crowds
    are cut into blocks, and each pair of blocks is a task's work. Sketches are compared first; only texts that have a
    likely partner are read.
    """
    for largest in (True, False):
        rows = crowds.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("crowd", "doc_id", "sketch", F.coalesce("component", "doc_id").alias("component"))
        mixed = (
            rows.groupBy("crowd", "component").agg(F.count("*").alias("n")).groupBy("crowd")
            .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most")).where("n > most.n")
        )
        rows = stored(rows.join(mixed, "crowd").select("crowd", "doc_id", "sketch", "component", (F.col("component") == F.col("most.component")).alias("top")), "crowds")
        likely = stored(rows.drop("sketch").join(_likely(_cells(rows, largest)), ["crowd", "doc_id"], "left_semi"), "likely")
        links = stored(_crowd_links(_cells(likely, largest), docs, size, percent), "crowd-links")
        if not links.isEmpty():
            groups = connected_components(links.union(groups.select("node", "component")))
        crowds = rows.where(~F.col("top")).select("crowd", "doc_id", "sketch")
    return groups


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets whose overlap is at least percent of their union.

    Returns one row per row of docs: doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (true for that document). Texts without words are linked with nothing. Documents with equal sets are one node
    of the search, so large groups of copies cost one row each; rows that share a doc_id are one document. A row with a
    null doc_id is its own component, which is null, and is kept.
    """
    signed = stored(_signed(docs, shingle), "signatures")
    sets = (
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("f1", "f2", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.min("signature").alias("signature"), F.min("sketch").alias("sketch"))
    )
    found = stored(_neighbours(sets), "candidates")
    pairs = stored(found.where("crowd is null").select("a", "b"), "pairs")
    # Texts move several times from here on, so those without a candidate are left behind first.
    wanted = stored(found.select(F.explode(F.array("a", "b")).alias("doc_id")).where("doc_id is not null").distinct(), "wanted")
    docs = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "texts")
    groups = connected_components(_confirmed(pairs, docs, shingle, percent))
    groups = _with_crowds(groups, found.where("crowd is not null").select("crowd", F.col("a").alias("doc_id"), "sketch"), docs, shingle, percent)
    same = signed.where("n_shingles > 0").groupBy("f1", "f2", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = same.join(groups, F.col("first") == F.col("node"), "left").select("f1", "f2", "n_shingles", F.coalesce("component", "first").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "f1", "f2").join(members, ["f1", "f2", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), shingle=4)
