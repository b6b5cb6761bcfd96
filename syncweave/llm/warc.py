"""Write pages as WARC archives and read chosen records back by byte range.

Every record is a gzip member of its own.  The tasks that write the archives
return the index: file, offset, length, URL and digest of each record.  To
read records, the index rows are sorted by place and neighbouring byte ranges
are joined into one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm.common import read_parquet, saved
from syncweave.session import new_workspace

# Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 100
# Ranges closer than this are read together, up to this size.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

_URL_CHARACTERS = ":/?#[]@!$&'()*+,;=-._~"
# A reading task gets about this much of the archives.
TASK_BYTES = 32 << 20

_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_types(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Rows ready to write: page_id, url, payload, digest, size and refers_to.

    Of equal payloads the one with the smallest id is written in full; the
    others refer to it.  A null html is an empty payload.
    """
    rows = pages.select(
        F.col(key).alias("page_id"),
        F.col(url).alias("url"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    first = (
        rows.where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("first_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    joined = rows.join(saved(first, "first-records"), F.col("digest") == F.col("first_digest"), "left")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return joined.select("page_id", "url", "payload", "digest", "size", refers_to.alias("refers_to"))


def _record(row: dict, date: str) -> bytes:
    """One WARC/1.1 record.  A revisit has no payload but names it by digest and size."""
    revisit = row["refers_to"] is not None
    block = _HTTP_HEAD + (b"" if revisit else row["payload"])
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe=_URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Payload-Length": row["size"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = {name: fields.get(name, "<urn:page:None>")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To")}
    ids = {name: None if value == "None" else int(value) for name, value in page.items()}
    block = rest[: int(fields["Content-Length"])]
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": ids["WARC-Record-ID"],
        "url": unquote(fields["WARC-Target-URI"]),
        "record_type": fields["WARC-Type"],
        "refers_to": ids["WARC-Refers-To"],
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(fields["Payload-Length"]),
        "payload": block[len(_HTTP_HEAD) :] if response else None,
    }


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, kinds[kind]) for name, kind in fields]))


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``record_types`` as archives under ``folder``; return their index.

    Every task writes a file under a new name.  The index holds only the files
    of tasks that ended well, so what a lost or repeated task leaves is never read.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                files.create_dir(path)
                out = files.open_output_stream(f"{path}/{name}", compression=None)
            index = []
            for row in batch.to_pylist():
                member = gzip.compress(_record(row, date), compresslevel=3, mtime=0)
                out.write(member)
                place = {"file": name, "offset": offset, "length": len(member)}
                index.append({k: row[k] for k in ("page_id", "url", "digest")} | place)
                offset += len(member)
            yield _batch(index, _INDEX)
        if out is not None:
            out.close()

    return saved(rows.mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the given index rows name, parsed; a revisit's payload is null."""
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, run in _runs(batch.to_pylist()):
                start, end = run[0][0], run[-1][0] + run[-1][1]
                with files.open_input_file(f"{path}/{name}") as archive:
                    data = archive.read_at(end - start, start)
                records = [_parsed(gzip.decompress(data[at - start : at - start + size])) for at, size in run]
                yield _batch(records, _RECORD)

    return places.sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def _runs(places: list[dict]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Join sorted byte ranges of a file that lie close together."""
    run: list[tuple[int, int]] = []
    name = None
    for place in places:
        at, size = place["offset"], place["length"]
        near = run and name == place["file"] and at - sum(run[-1]) <= GAP_BYTES
        if run and not (near and at + size - run[0][0] <= READ_BYTES):
            yield name, run
            run = []
        name = place["file"]
        run.append((at, size))
    if run:
        yield name, run


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each record.

    Size and digest are those of the payload as read; for revisits, those that
    the record names.
    """
    archives = new_workspace(spark, "warc")
    index = write_archives(record_types(read_parquet(spark, folder, "pages")), archives)
    payload = F.col("payload")
    return read_records(index, archives).select(
        "page_id",
        F.coalesce(F.octet_length(payload).cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), F.col("digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
