"""Web pages in WARC archives: writing with revisit records, reading by verified boundaries.

Archives are read in splits, and a split can't know whether the bytes that begin a record are
one or part of a page. So each task takes every such mark as a candidate, and works out where
its successor would start. Candidates that follow each other this way form runs. Pointer
jumping from the start of each file, over the few runs instead of the many records, then keeps
what can be reached: marks inside pages are not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import checkpoint_root, workspace

MARK = b"WARC/1.1\r\n"
END = "\r\n\r\n"
MOST_BYTES = 10**18  # no record claims more, so the places of its successors fit a long
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "record_bytes long, whole boolean")


def with_record_types(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """``pages(page_id, html)`` with ``payload_digest, payload_bytes, refers_to``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the largest page_id is kept in
    full; ``refers_to`` is that page_id for all others and null otherwise. Null html is empty.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.withColumns({"payload_digest": F.sha1(payload), "payload_bytes": F.length(payload).cast("long")})
    # Stored first, so Spark knows its size: a small table is sent to the pages, which then stay
    # where they are; a large one is joined by a shuffle.
    path = f"{workspace(spark, 'warc')}/kept"
    (pages.select("page_id", F.unhex(F.sha1(payload)).alias("_digest"), F.length(payload).alias("n"))
     .where(F.col("n") >= min_revisit_bytes)
     .groupBy("_digest").agg(F.max("page_id").alias("_kept_id"), F.count("*").alias("copies"))
     .where("copies > 1").select("_digest", "_kept_id").write.parquet(path))
    return (digested.withColumn("_digest", F.unhex("payload_digest"))
            .join(spark.read.parquet(path), "_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_kept_id")), F.col("_kept_id")))
            .drop("_digest", "_kept_id"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = 1000) -> None:
    """Writes a record for each row of ``pages(page_id, url, html)`` to archives in a new ``folder``.

    Spark's text writer commits whole files only, so a lost task leaves no half archive. ``date``
    is the capture time in all records. Spaces and control characters in a url are left out; a
    null page_id or url leaves its value empty.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    text("payload_bytes"), F.lit(END))
    is_revisit = F.col("refers_to").isNotNull()
    size = F.length(http) + F.when(is_revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit(MARK.decode()), F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), text("page_id"), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(text("url"), r"[\x00-\x20\x7F]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(is_revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), text("refers_to"),
                                    F.lit(f">\r\nWARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), size.cast("string"), F.lit(END),
        http, F.when(is_revisit, "").otherwise(text("html")))
    with_record_types(pages, min_revisit_bytes).select(record.alias("value")).write.option("lineSep", END).text(folder)


def _field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"(?:^|\r\n)" + name + rb":[ \t]*([^\r\n]*)", head, re.IGNORECASE)
    return found and found[1].strip()


def _number(value: bytes | None) -> int | None:
    """A whole number in the range of a long, alone or in the name of a page."""
    found = re.fullmatch(rb"(?:<urn:page:)?(-?\d{1,19})>?", value or b"")
    number = int(found[1]) if found else None
    return number if found and -2**63 <= number < 2**63 else None


def _table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """``rows`` with exact numbers: by default pandas rounds long ones in a column with nulls."""
    return pd.DataFrame(rows, columns=columns, dtype=object).astype(
        {c: "Int64" for c in ("page_id", "refers_to", "payload_bytes", "record_bytes")})


def parse_record(data: bytes) -> tuple:
    """The fields of RECORD for what follows a mark; all null if no header does.

    ``record_bytes`` is the size that the header claims, from the mark to the next record;
    ``whole`` says that ``data`` has just that size. Only then is the payload digested.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    size = _number(_field(head, b"Content-Length"))
    if not found or size is None or not 0 <= size <= MOST_BYTES:
        return (None,) * 6 + (False,)
    record_bytes = len(MARK) + len(head) + 4 + size + 4
    whole = len(MARK) + len(data) == record_bytes
    kind = (_field(head, b"WARC-Type") or b"").decode("utf-8", "replace")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    if kind == "revisit":
        length = _number(_field(http, b"Content-Length"))
        digest = (_field(head, b"WARC-Payload-Digest") or b"").removeprefix(b"sha1:").decode("utf-8", "replace")
    else:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest() if whole else None
    return (_number(_field(head, b"WARC-Record-ID")), kind, _number(_field(head, b"WARC-Refers-To")),
            length, digest, record_bytes, whole)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between marks, in the order of each split: ``file, split, value``."""
    return spark.read.option("lineSep", MARK.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each piece's place in its split, parsed header and run."""
    now, at, run, due = None, 0, 0, None
    for frame in frames:
        out = []
        for file, split, value in zip(frame["file"], frame["split"], frame["value"]):
            if (file, split) != now:
                now, at, run, due = (file, split), 0, 0, None
            fields = parse_record(value)
            if at != due:
                run += 1
            due = at + fields[5] if fields[5] else None
            out.append((file, split, run, at, len(value) + len(MARK), *fields))
            at += len(value) + len(MARK)
        yield _table(out, ["file", "split", "run", "at", "piece_bytes", *(f.split()[0] for f in RECORD.split(", "))])


def _reached(candidates: DataFrame) -> DataFrame:
    """``file, split, run, entry``: runs on the way from a file's start and where the way enters them."""
    runs = candidates.groupBy("file", "split", "run").agg(
        F.max_by(F.col("start") + F.col("record_bytes"), "start").alias("exit"))
    place = F.struct("split", "run")
    jumps = (runs.select("file", place.alias("node"), F.col("exit").alias("start"))
             .join(candidates.select("file", "start", place.alias("next")), ["file", "start"])
             .select("file", "node", "next", F.col("start").alias("entry")).checkpoint())
    reached = candidates.where("start = 0").select("file", place.alias("node"), F.lit(0).cast("long").alias("entry"))
    count = -1
    while True:
        reached = reached.checkpoint()
        if (now := reached.count()) == count:
            return reached.select("file", "node.*", "entry")
        count = now
        further = reached.select("file", "node").join(jumps, ["file", "node"]).select(
            "file", F.col("next").alias("node"), "entry")
        reached = reached.union(further).groupBy("file", "node").agg(F.min("entry").alias("entry"))
        second = jumps.select("file", F.col("node").alias("next"), F.col("next").alias("last"), F.col("entry").alias("enter"))
        jumps = (jumps.join(second, ["file", "next"])
                 .select("file", "node", F.col("last").alias("next"), F.col("enter").alias("entry")).checkpoint())


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_bytes, payload_digest`` of each record in ``folder``.

    Length and digest are those of the full payload: measured for responses, stated by revisits.
    Records whose payload holds a mark are put together again from their pieces.
    """
    checkpoint_root(spark)
    path = f"{workspace(spark, 'warc')}/candidates"
    # A piece starts after its mark; the first piece of a file is the nothing before its first mark.
    (_pieces(spark, folder).mapInPandas(_candidates, f"file string, split long, run int, at long, piece_bytes long, {RECORD}")
     .write.parquet(path))
    found = spark.read.parquet(path)
    sizes = found.groupBy("file", "split").agg(F.sum("piece_bytes").alias("bytes"))
    before = (sizes.join(sizes.select("file", F.col("split").alias("earlier"), F.col("bytes").alias("past")), "file")
              .groupBy("file", "split").agg(F.sum(F.when(F.col("earlier") < F.col("split"), F.col("past")).otherwise(0)).alias("base")))
    found = (found.join(before, ["file", "split"]).withColumn("start", F.col("base") + F.col("at") - len(MARK))
             .where("start >= 0"))
    records = found.join(_reached(found), ["file", "split", "run"]).where("start >= entry AND record_bytes IS NOT NULL")
    columns = [f.split()[0] for f in RECORD.split(", ")][:5]
    broken = records.where("NOT whole").select("file", F.col("start").alias("first"), "record_bytes")
    if broken.isEmpty():
        return records.select(*columns)

    def numbered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, at = None, 0
        for frame in frames:
            places = []
            for file, split, value in zip(frame["file"], frame["split"], frame["value"]):
                if (file, split) != now:
                    now, at = (file, split), 0
                places.append(at)
                at += len(value) + len(MARK)
            yield frame.assign(at=places)

    parts = (found.select("file", "split", "at", "start").join(broken, "file")
             .where("start >= first AND start < first + record_bytes").select("file", "split", "at", "start", "first"))
    data = _pieces(spark, folder).mapInPandas(numbered, "file string, split long, value binary, at long")
    # A group is one record, so it is no larger than a page.
    whole = (data.join(parts, ["file", "split", "at"]).groupBy("file", "first")
             .agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts")))

    @F.pandas_udf(RECORD)
    def parsed(groups: pd.Series) -> pd.DataFrame:
        rows = [parse_record(MARK.join(bytes(p["value"]) for p in group)) for group in groups]
        return _table(rows, [f.split()[0] for f in RECORD.split(", ")])

    return records.where("whole").select(*columns).union(
        whole.select(parsed("parts").alias("record")).select(*[f"record.{c}" for c in columns]))
