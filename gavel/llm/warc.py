"""Web archives: pages as WARC records, and one ordered index of many archives.

Spark's text writer makes the files, one record a row, so they can lie in any store
that Spark reaches. Reading back gives one sorted run of captures for each batch of
records. The runs are cut at common key bounds, and each range of keys is merged from
its pieces of all runs by a loser tree, so the ranges in turn list every capture by
URL key and time, however many there are of one URL.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import broadcast_if_few, settled
from gavel.llm.exact import FEW, frequent_keys, group_copies, numbered, one_of_repeats

CRLF = "\r\n"
VERSION = "WARC/1.1"
#: Ends a record and begins the next. Where a page holds the version itself, its body is sent in HTTP
#: chunks that part the version, so these characters stand nowhere else.
BETWEEN = f"{CRLF}{CRLF}{VERSION}{CRLF}"
#: Captures in a range of the index, about, and keys sampled for each range.
RANGE, SAMPLED = 100_000, 10
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

FIELDS = [("url_key", "string"), ("captured_at", "string"), ("page_id", "long"), ("url", "string"), ("payload_bytes", "long"),
          ("payload_digest", "string"), ("record_type", "string"), ("refers_to", "long"), ("archive", "string")]
KINDS = {"string": pa.string(), "long": pa.int64()}
CAPTURE = pa.struct([(name, KINDS[kind]) for name, kind in FIELDS])
ROW = ", ".join(f"{name} {kind}" for name, kind in FIELDS)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32: each 5 hexadecimal digits make 4 of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload.cast("binary")), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _chunked(payload: Column) -> Column:
    parts = F.split(payload, r"(?<=WARC)(?=/1\.1)", -1)
    sized = F.transform(parts, lambda p: F.concat(F.hex(F.octet_length(p)), F.lit(CRLF), p, F.lit(CRLF)))
    return F.concat(F.array_join(sized, ""), F.lit(f"0{CRLF}{CRLF}"))


def _record(crawled_at: str) -> Column:
    """The record of a row with ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``, but for its last two line ends."""
    chunk = F.col("payload").contains(VERSION)
    revisit = F.col("revisit")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    F.when(chunk, F.lit("Transfer-Encoding: chunked")).otherwise(
                        F.concat(F.lit("Content-Length: "), F.octet_length("payload"))), F.lit(CRLF + CRLF))
    block = F.concat(http, F.when(revisit, "").when(chunk, _chunked(F.col("payload"))).otherwise(F.col("payload")))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    heads = F.concat(
        F.lit(f"{VERSION}{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: <urn:page:"), page, F.lit(f">{CRLF}WARC-Date: {crawled_at}{CRLF}WARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit(f"{CRLF}Payload-Length: "), F.octet_length("payload"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Refers-To: <urn:page:"),
                                 F.coalesce(F.col("refers_to").cast("string"), F.lit("")), F.lit(">"))).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "))
    return F.concat(heads, F.octet_length(block), F.lit(CRLF + CRLF), block)


def write_archives(pages: DataFrame, folder: str, crawled_at: str, least_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is
    stored as a response and the others refer to it; shorter ones are all stored. A null
    payload counts as empty. Of rows that repeat that page_id too, one is the response.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("id"), "url", payload.alias("payload"), payload_digest(payload).alias("key"))
    keys = numbered(rows.where(F.octet_length("payload") >= least_bytes).select("id", "key"))
    copies = settled(group_copies(keys, frequent_keys(keys)).where("n > 1"))
    firsts = copies.where("kept").select("key", F.col("first.id").alias("refers_to"), F.lit(True).alias("copied"))
    repeats = copies.where("again").select("id", "key").distinct()
    rows = rows.join(broadcast_if_few(firsts, FEW), "key", "left")
    # The first of the rows that repeat the response's own id stays a response.
    if repeats.isEmpty():
        later = F.lit(False)
    else:
        rows, later = one_of_repeats(rows, repeats, ["id", "key"]), F.col("copy_no") > 1
    revisit = F.coalesce("copied", F.lit(False)) & (later | ~F.col("id").eqNullSafe(F.col("refers_to")))
    (rows.select(F.col("id").alias("page_id"), "url", "payload", F.col("key").alias("digest"), "refers_to", revisit.alias("revisit"))
     .select(_record(crawled_at).alias("value")).write.option("lineSep", CRLF + CRLF).text(folder))


def url_key(url: str) -> str:
    """The URL with its host name reversed, so that pages of a site sort together: ``org,example)/path?query``."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # not a URL
        return url.lower()


def _joined(body: bytes) -> bytes:
    """The payload of an HTTP body in chunks."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def parse_record(record: bytes, archive: str) -> dict:
    """The capture that a record (without its version line) describes. A response's digest is taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(CRLF) if ": " in line)
    block = block[:int(fields["Content-Length"])]
    page = [x.removeprefix("<urn:page:").removesuffix(">") for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To", ""))]
    size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        http, _, payload = block.partition(b"\r\n\r\n")
        payload = _joined(payload) if b"Transfer-Encoding: chunked" in http else payload
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = fields.get("WARC-Target-URI", "")
    return {"url_key": url_key(url), "captured_at": fields["WARC-Date"], "page_id": int(page[0]) if page[0] else None, "url": url,
            "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": int(page[1]) if page[1] else None, "archive": archive}


def order_of(capture: dict) -> tuple:
    """What captures are sorted by: URL key, time, page id (none last)."""
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is None, page or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in ``folder``: one row with a sorted run for each batch of records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = [parse_record(r.as_py().removeprefix(f"{VERSION}{CRLF}".encode()), a)
                        for r, a in zip(batch.column("record"), batch.column("archive").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([sorted(captures, key=order_of)], pa.list_(CAPTURE))], ["captures"])
    records = spark.read.option("lineSep", BETWEEN).text(folder).select(
        F.col("value").cast("binary").alias("record"), F.col("_metadata.file_name").alias("archive"))
    return records.mapInArrow(run, f"captures array<struct<{ROW.replace(' ', ':').replace(',:', ',')}>>")


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """The captures of sorted runs in order, by a loser tree.

    Each inner node holds the run that lost there, so replacing the winner takes one
    comparison for each level. Runs that have ended lose to all others.
    """
    size = max(len(runs), 1)
    at = [0] * size

    def key(run: int) -> tuple:
        return (0, *order_of(runs[run][at[run]]), run) if run < len(runs) and at[run] < len(runs[run]) else (1,)
    heads = [key(run) for run in range(size)]
    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best][0] == 0:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = key(best)
        node = (best + size) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(runs: DataFrame) -> DataFrame:
    """One row per capture with its ``place``: places order all captures by URL key, time and page id.

    Key bounds come from a sample of one key in RANGE / SAMPLED, which only decides how
    even the ranges are.
    """
    runs = settled(runs)
    captures = runs.select(F.explode("captures").alias("c"))
    count = captures.count()
    ranges = max(1, count // RANGE)
    keys = captures.sample(SAMPLED / RANGE, seed=7).select("c.url_key", "c.captured_at", "c.page_id")
    sample = sorted(order_of(r.asDict()) for r in keys.collect()) if ranges > 1 else []
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("captures"):
                run = run.as_py()
                keys = [order_of(c) for c in run]
                ends = [0, *(bisect_left(keys, b) for b in bounds), len(run)]
                parts = [(i, run[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int64()),
                                                  pa.array([p for _, p in parts], pa.list_(CAPTURE))], ["part", "captures"])

    def merge(pieces: pa.Table) -> pa.Table:
        part = pieces["part"][0].as_py() << 32
        merged = list(merge_runs(pieces["captures"].to_pylist()))
        table = pa.Table.from_pylist(merged, pa.schema(list(CAPTURE)))
        return table.append_column("place", pa.array(range(part, part + len(merged)), pa.int64()))
    pieces = runs.mapInArrow(cut, f"part long, {runs.schema['captures'].name} {runs.schema['captures'].dataType.simpleString()}")
    return pieces.groupBy("part").applyInArrow(merge, f"{ROW}, place long")
