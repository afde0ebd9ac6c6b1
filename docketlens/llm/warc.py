"""WARC archives of web pages: writing with revisit records, and reading in splits with verified record boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from docketlens.llm.storage import shared_folder, stored

MAGIC, END = "WARC/1.0\r\n", "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, five hexadecimal digits giving four letters."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write a record for every row of pages (page_id, url, html) to archives in path, one per task.

    Of records with equal payloads of at least revisit_bytes, the one with the largest page_id is a response; the others
    are revisits that name it and carry no payload. A null html is an empty payload, a null url leaves its header out.
    Rows that share the largest page_id are all responses; a null page_id gives a response with the id null.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"))
    groups = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    # Only what has copies is kept for the join, so that pages need not move where copies are few.
    groups = stored(groups.where("least < refers_to").select("digest", "refers_to"), "copies")
    pages = pages.join(groups, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("refers_to"), F.lit(False))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def name(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("null")), F.lit(">"))

    headers = F.concat_ws(
        "\r\n", F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"), F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), (F.octet_length(body) + len(_HTTP)).cast("string")),
    )
    record = F.concat(F.lit(MAGIC), headers, F.lit(END + _HTTP), body)
    # Each written line is a record, and the line separator is what ends a record.
    pages.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)


def _length(head: bytes) -> int:
    """Bytes of the record whose headers these are, from behind its magic to its end; -1 if they are no headers."""
    top, found, _ = head.partition(b"\r\n\r\n")
    for line in top.split(b"\r\n") if found else ():
        key, _, value = line.partition(b":")
        if key.strip().lower() == b"content-length" and value.strip().isdigit():
            return len(top) + 4 + int(value) + 4
    return -1


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, bytes]]:
    """The fragments of each split in their order, with their places counted from the split's first one."""
    split, at = None, 0
    for batch in batches:
        for file, block, value in zip(*(batch[c].to_pylist() for c in ("file", "block", "value"))):
            if (file, block) != split:
                split, at = (file, block), 0
            yield split, at, value
            at += len(value) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fragment's place, size and successor, and where the chain from it leaves the split."""

    def chained(split: tuple[str, int], rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        leaves = {}
        for at, _, length in reversed(rows):
            to = at + length + len(MAGIC)
            leaves[at] = -1 if length < 0 else leaves.get(to, to if to > rows[-1][0] else -1)
        n = len(rows)
        columns = [[split[0]] * n, [split[1]] * n, *map(list, zip(*rows)), [leaves[x[0]] for x in rows]]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, [pa.string()] + [pa.int64()] * 5)], ["file", "block", "at", "size", "length", "leaves"])

    split, rows = None, []
    for now, at, value in _placed(batches):
        if now != split and rows:
            yield chained(split, rows)
            rows = []
        split = now
        rows.append((at, len(value), _length(value)))
    if rows:
        yield chained(split, rows)


def _record(value: bytes) -> tuple:
    """Type, id, URI, referred id, stated digest and payload of a record given from behind its magic."""
    top, _, rest = value.partition(b"\r\n\r\n")
    heads = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in top.split(b"\r\n"))}
    block = rest[: int(heads[b"content-length"])]
    if heads.get(b"content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    names = (b"warc-type", b"warc-record-id", b"warc-target-uri", b"warc-refers-to", b"warc-payload-digest")
    return (*(heads.get(x) for x in names), block)


_FIELDS = "record_type string, record_id string, target_uri string, refers_to string, stated_digest string, payload binary"
_NAMES = [x.split()[0] for x in _FIELDS.split(", ")]


def _rows(records: list[tuple], extra: dict[str, list]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.binary()]
    columns = zip(*records) if records else [[]] * 6
    return pa.RecordBatch.from_arrays([*(pa.array(v) for v in extra.values()), *(pa.array(list(c), k) for c, k in zip(columns, kinds))], [*extra, *_NAMES])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in path: record_type, record_id, target_uri, refers_to, stated_digest and payload.

    Files are read in splits and cut at every record magic, also at those that stand in a payload. Each task states the
    successor of its candidates by their lengths; pointer jumping from the start of every file finds the splits' first
    true records, and what the chain steps over is payload. The payload of an http block is what follows its headers.
    A file whose chain breaks ends there.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    pieces = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    found = stored(pieces.mapInArrow(_candidates, "file string, block long, at long, size long, length long, leaves long"), "candidates")

    # Places in the file: each split begins where the one before it ends.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "block").agg(F.max(F.col("at") + F.col("size") + len(MAGIC)).alias("bytes"))
    splits = stored(splits.withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0))), "splits")
    whole = found.join(splits, ["file", "block"]).select("*", (F.col("base") + F.col("at")).alias("place"))

    jumps = whole.where("leaves >= 0").select("file", "place", (F.col("base") + F.col("leaves")).alias("to"))
    reached = splits.select("file", F.lit(len(MAGIC)).cast("long").alias("place")).distinct()
    known, rounds = reached.count(), (splits.groupBy("file").count().agg(F.max("count")).first()[0] or 0).bit_length()
    for _ in range(rounds):
        reached = stored(reached.union(reached.join(jumps, ["file", "place"]).select("file", F.col("to").alias("place"))).distinct(), "reached")
        if (now := reached.count()) == known:
            break
        known = now
        ahead = jumps.select("file", F.col("place").alias("to"), F.col("to").alias("next"))
        jumps = stored(jumps.join(ahead, ["file", "to"]).select("file", "place", F.col("next").alias("to")), "jumps")

    # From its first true record on, the chain inside a split is followed by its own task.
    entries = whole.join(reached, ["file", "place"]).groupBy("file", "block").agg(F.min("at").alias("entry"))

    def follow(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        owner, last, due = [], None, table["entry"][0].as_py()
        for at, length in zip(table["at"].to_pylist(), table["length"].to_pylist()):
            if at == due:
                last, due = (at, at + length + len(MAGIC)) if length >= 0 else (None, None)
            owner.append(last)
        return table.select(["file", "block", "at", "size", "length", "base"]).append_column("owner", pa.array(owner, pa.int64()))

    owned = whole.join(entries, ["file", "block"], "left").select("file", "block", "at", "size", "length", "base", "entry")
    owned = owned.groupBy("file", "block").applyInArrow(follow, "file string, block long, at long, size long, length long, base long, owner long")
    # A record that runs past its split also owns the next splits' fragments up to their first true record.
    place = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tails = owned.groupBy("file", "block").agg(F.max(F.col("base") + F.col("owner")).alias("tail")).withColumn("tail", F.last("tail", True).over(place))
    owned = owned.join(tails, ["file", "block"]).withColumn("owner", F.coalesce(F.col("base") + F.col("owner"), "tail"))
    # Whole records are the rule; only fragments of others, and what belongs to no record, are listed.
    single = (F.col("owner") == F.col("base") + F.col("at")) & (F.col("size") >= F.col("length") - len(END))
    odd = stored(owned.where(~F.coalesce(single, F.lit(False))).select("file", "block", "at", "owner", (F.col("base") + F.col("at")).alias("place")), "fragments")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for split, at, value in _placed(batches):
            length = _length(value)
            if 0 <= length <= len(value) + len(END):
                rows.append((*split, at, _record(value)))
                size += len(value)
            if size > 4 << 20:
                yield _rows([x[3] for x in rows], {"file": [x[0] for x in rows], "block": [x[1] for x in rows], "at": [x[2] for x in rows]})
                rows, size = [], 0
        if rows:
            yield _rows([x[3] for x in rows], {"file": [x[0] for x in rows], "block": [x[1] for x in rows], "at": [x[2] for x in rows]})

    complete = pieces.mapInArrow(parse, f"file string, block long, at long, {_FIELDS}").join(odd, ["file", "block", "at"], "left_anti").select(*_NAMES)
    if odd.where("owner is not null").isEmpty():
        return complete

    def place_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), at, value in _placed(batches):
            yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "at": [at], "value": [value]})

    def join_up(key: tuple, table: pa.Table) -> pa.Table:
        value = MAGIC.encode().join(table.sort_by("place")["value"].to_pylist())
        return pa.Table.from_batches([_rows([_record(value)] if _length(value) >= 0 else [], {})])

    # The first fragment of such a record is listed too, as it does not hold all of it.
    spliced = pieces.mapInArrow(place_all, "file string, block long, at long, value binary").join(odd.where("owner is not null"), ["file", "block", "at"])
    return complete.union(spliced.groupBy("file", "owner").applyInArrow(join_up, _FIELDS))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every page's payload and what its record refers to.

    The archives are not compressed, so that large ones are read in several splits.
    """
    path = shared_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"), path, compression="none")

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    records = read_warc(spark, path).select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
    records = stored(records, "records")
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    full = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    return responses.unionByName(revisits.drop("payload_bytes", "payload_digest").join(full, "refers_to", "left"))
