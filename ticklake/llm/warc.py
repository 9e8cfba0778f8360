"""Web archives (WARC 1.1) written as deterministic shards, and read back.

Pages are sorted by id and cut into shards of equal row counts, from exact positions, so the same
pages always give the same files. One task writes a shard as a run of files, each closed once it
has reached a compressed size. Every record is a gzip member of its own, with headers and digests
made anew. A payload that several pages share is stored once, with the largest page id; the other
pages become revisit records that refer to it.

Files are committed in three steps that can each be repeated after a failure: tasks write under
temporary names, the names of finished files are saved as a manifest table, and the files of that
table are moved to their final names. Files of lost or repeated tasks are in no manifest and are
never read. Tasks reach the archive folder through ``pyarrow.fs``, which opens local and shared
folders, HDFS and object stores by their address.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_right

import pandas as pd
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import read_corpus
from ticklake.operators.joins import join_small
from ticklake.operators.ordering import with_global_position
from ticklake.workspace import materialize, run_folder

# Payload bytes per shard, the unit of work, and compressed bytes after which a file is closed.
SHARD_BYTES, FILE_BYTES = 64 << 20, 16 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST_SCHEMA = "file string, temporary string, records long, bytes long, first_page string, last_page string"

RECORD_SCHEMA = (
    "page_id string, record_type string, url string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary"
)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(lines: dict[str, str | int], first: str) -> bytes:
    clean = (f"{k}: {str(v).replace(chr(13), ' ').replace(chr(10), ' ')}" for k, v in lines.items())
    return ("\r\n".join([first, *clean]) + "\r\n\r\n").encode()


def record(page_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit when ``refers_to`` names a page."""
    http = _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}, "HTTP/1.1 200 OK")
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return gzip.compress(_headers(fields, "WARC/1.1") + block + b"\r\n\r\n", 6, mtime=0)


def _revisits(facts: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the payloads that another, larger page id holds too."""
    shared = (
        facts.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest", "payload_bytes")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
        .where("least <> refers_to")
        .drop("least")
    )
    return join_small(facts, shared, ["digest", "payload_bytes"]).where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` under ``folder`` and return the manifest of files.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is ``html``
    in UTF-8; null is empty. Payloads of at least ``least_revisit_bytes`` that several pages share are
    stored once. A null url is written as empty. Rows without a ``page_id`` raise an error, since a
    record needs an id; repeated rows give repeated records, and pages of one id with different payloads
    each keep their own. An empty table writes no file.
    ``date`` is the time of capture put on every record.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    page_id = F.when(F.col("page_id").isNull(), F.raise_error(F.lit("a page has no page_id"))).otherwise(F.col("page_id"))
    facts = pages.select(page_id.alias("page_id"), F.sha1(html).alias("digest"), F.octet_length(html).alias("payload_bytes"))
    facts = materialize(facts, "page-digests")
    total = facts.agg(F.count(F.lit(1)).alias("pages"), F.sum("payload_bytes").alias("bytes")).first()
    shards = max(1, min(total["pages"], -(-(total["bytes"] or 0) // shard_bytes)))
    positions = with_global_position(facts.select("page_id"), ["page_id"])
    shard_of = F.floor((F.col("position") - 1) * shards / max(1, total["pages"]))
    # One page id per shard of many megabytes, so this list stays small.
    firsts = positions.groupBy(shard_of.alias("shard")).agg(F.min("page_id").alias("first")).orderBy("first").collect()
    bounds = [r["first"] for r in firsts][1:]

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: bisect_right(bounds, i)).astype("int32")

    # Marks of revisits sort right before the rows of their page and payload, so one shuffle brings both together.
    columns = ["page_id", "digest", "row", "refers_to", "url", "html"]
    marks = _revisits(facts, least_revisit_bytes).select(
        "page_id", "digest", F.lit(0), F.col("refers_to").cast("string"), F.lit(None), F.lit(None)
    )
    rows = pages.select("page_id", F.sha1(html), F.lit(1), F.lit(None).cast("string"), "url", "html")
    both = rows.toDF(*columns).unionByName(marks.toDF(*columns))
    sharded = both.withColumn("shard", shard("page_id")).repartition(shards, "shard")
    sharded = sharded.sortWithinPartitions("shard", "page_id", "digest", "row", "url")
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"

    def write(batches):
        store, root = fs.FileSystem.from_uri(temporary)
        attempt = f"{root}/{uuid.uuid4().hex}"
        store.create_dir(attempt, recursive=True)
        out, entry, current, number, mark = None, {}, None, 0, (None, None, None)

        def close():
            out.close()
            return pd.DataFrame([entry])

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.row == 0:
                    mark = (row.page_id, row.digest, row.refers_to)
                    continue
                if out is not None and (row.shard != current or entry["bytes"] >= file_bytes):
                    yield close()
                    out = None
                if row.shard != current:
                    current, number = row.shard, 0
                if out is None:
                    name = f"pages-{current:06d}-{number:04d}.warc.gz"
                    out = store.open_output_stream(f"{attempt}/{name}", compression=None)
                    entry = {"file": name, "temporary": f"{attempt}/{name}", "records": 0, "bytes": 0}
                    entry["first_page"] = str(row.page_id)
                    number += 1
                refers_to = mark[2] if mark[:2] == (row.page_id, row.digest) else None
                data = record(str(row.page_id), row.url or "", (row.html or "").encode("utf-8", "replace"), refers_to, date)
                out.write(data)
                entry |= {"records": entry["records"] + 1, "bytes": entry["bytes"] + len(data), "last_page": str(row.page_id)}
        if out is not None:
            yield close()

    manifest = materialize(sharded.mapInPandas(write, MANIFEST_SCHEMA), "archive-manifest")

    def publish(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for source, name in zip(batch["temporary"], batch["file"]):
                # A repeated task finds its file moved already.
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, f"{root}/{name}")
            yield batch

    manifest.mapInPandas(publish, MANIFEST_SCHEMA).drop("temporary").write.parquet(f"{folder}/manifest")
    # What repeated or lost tasks of this run left under its own temporary name.
    store, root = fs.FileSystem.from_uri(temporary)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        store.delete_dir(root)
    return spark.read.parquet(f"{folder}/manifest")


def _fields(stream) -> tuple[str, dict[str, str]]:
    first = stream.readline().decode().strip()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first, fields


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the files that the manifest of ``folder`` names.

    The payload of each response is checked against its digest; a revisit has a null payload and
    the length and digest of the payload it refers to.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    files = manifest.repartition(max(1, manifest.count()), "file")

    def parse(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    while True:
                        version, fields = _fields(stream)
                        if not version:
                            break
                        block = stream.read(int(fields["content-length"]))
                        stream.read(4)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and (_digest(payload) != digest or len(payload) != length):
                            raise ValueError(f"{name}: the payload of {fields['warc-record-id']} is damaged")
                        page = fields["warc-record-id"][len("<urn:page:") : -1]
                        other = fields["warc-refers-to"][len("<urn:page:") : -1] if revisit else None
                        rows.append(
                            (page, fields["warc-type"], fields["warc-target-uri"], length, digest, other, None if revisit else payload)
                        )
                        size += len(payload)
                        if size > 8 << 20 or len(rows) >= 5_000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.strip().split()[0] for c in RECORD_SCHEMA.split(",")]
    return files.mapInPandas(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table written to new archives in the shared folder, as read back from them."""
    pages = read_corpus(spark, folder, "pages")
    archives = run_folder(spark, "web-archives")
    write_archives(pages, archives)
    id_type = dict(pages.dtypes)["page_id"]
    return read_archives(spark, archives).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
    )
