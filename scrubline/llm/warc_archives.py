"""Web pages in WARC archives, and archives made seekable.

Spark's text writer leaves an archive as one gzip stream over the whole file,
as many crawls are stored. Such a file can only be read from its start. The
normaliser inflates each file once, writes every record again as a gzip member
of its own, and puts an index beside the archive: offset and length of every
member. Any record can then be read by itself.

Of pages with the same content, one record holds it and the others refer to
that record.

Defined results: a NULL payload is empty. A NULL URL leaves its header out.
Pages without an id are kept; they never hold the content for others. An empty
table gives no archives. A record is held in memory whole, next to its packed
form. An archive that ends inside a record is an error.
"""

from __future__ import annotations

import gzip
import os
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ends a record's header, and the record.
BREAK = b"\r\n\r\n"
#: Copies of one payload are dealt to so many groups when they look up the page that holds it.
SALTS = 32
#: Bytes of records that are handed on together.
BATCH_BYTES = 1 << 24
RECORDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
MANIFEST = "archive string, offsets string, n_records long"


def _holders(pages: DataFrame, shortest: int) -> DataFrame:
    """For every payload of ``shortest`` bytes or more that several pages have: the largest id among them."""
    counted = pages.where(F.col("size") >= shortest).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("pages"))
    return counted.where("pages > 1").select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))


def write_archives(
    pages: DataFrame, path: str, shortest: int = 1000, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write one record for each page to gzip-compressed archives in the folder ``path``.

    Pages whose payload has at least ``shortest`` bytes and equals that of a page with a larger id become revisits of
    the largest one: records with the headers, length and digest, but without the payload.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    measured = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(url_col, r"[\r\n]", "%0A").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    salted = measured.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    placed = salted.join(_holders(measured, shortest), ["digest", "salt"], "left")
    revisits = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisits, http).otherwise(F.concat(http, "payload"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisits, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.lit(f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), name(F.col("holder")))),
        F.when(revisits, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = placed.select(F.concat(headers, F.lit(BREAK.decode()), block))
    records.write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(path)


def header_fields(header: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line has no name and is left out."""
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n"))
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an archive that comes in pieces, each with its closing line breaks."""
    held, size = bytearray(), None
    for piece in pieces:
        held += piece
        while held:
            if size is None:
                end = held.find(BREAK)
                if end < 0:
                    break
                size = end + len(BREAK) + int(header_fields(bytes(held[:end]))["content-length"]) + len(BREAK)
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def normalise(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write the archives of ``source`` again to ``path``, one gzip member for each record, with an index beside each.

    Returns the new files, from a table that is written last: files of tasks that were lost or repeated are in the
    folder, but not in the table. Both folders must be open to all executors.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        attempt = TaskContext.get().taskAttemptId()
        files, folder = _file_system(f"{path}/archives")
        files.create_dir(folder)

        def rewrite(source_file: str, pieces: Iterator[bytes]) -> dict:
            name = f"{os.path.basename(source_file).split('.')[0]}-{attempt}.warc.gz"
            offset, lines = 0, []
            with files.open_output_stream(f"{folder}/{name}", compression=None) as archive:
                for record in split_records(pieces):
                    member = gzip.compress(record, 6, mtime=0)
                    archive.write(member)
                    lines.append(f"{offset}\t{len(member)}\n")
                    offset += len(member)
            with files.open_output_stream(f"{folder}/{name}.index", compression=None) as index:
                index.write("".join(lines).encode())
            return {"archive": name, "offsets": f"{name}.index", "n_records": len(lines)}

        # A task may read several files, one after another.
        rows = ((file, value) for batch in batches for file, value in zip(batch.column(1).to_pylist(), batch.column(0), strict=True))
        row = next(rows, None)
        while row is not None:
            current = row[0]

            def pieces() -> Iterator[bytes]:
                nonlocal row
                while row is not None and row[0] == current:
                    yield row[1].as_py() + BREAK
                    row = next(rows, None)

            yield pa.RecordBatch.from_pylist([rewrite(current, pieces())])

    lines = spark.read.option("lineSep", BREAK.decode()).text(source).select(F.col("value").cast("binary"), "_metadata.file_path")
    lines.mapInArrow(write, MANIFEST).write.parquet(f"{path}/files")
    return spark.read.parquet(f"{path}/files")


def _record(data: bytes) -> dict:
    header, _, rest = data.partition(BREAK)
    fields = header_fields(header)
    http, _, payload = rest[: -len(BREAK)].partition(BREAK)
    page = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    return {
        "page_id": page("warc-record-id"),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": int(header_fields(http)["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the normalised archives in ``path``, each read by its place in the index.

    A revisit has no payload; its size and digest are those of the full one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _file_system(f"{path}/archives")
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_stream(f"{folder}/{row["offsets"]}", compression=None) as index:
                places = [tuple(map(int, line.split(b"\t"))) for line in index.read().splitlines()]
            with files.open_input_file(f"{folder}/{row['archive']}") as archive:
                found, held = [], 0
                for offset, length in places:
                    data = zlib.decompress(archive.read_at(length, offset), 31)
                    found.append(_record(data))
                    held += len(data)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema=arrow)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=arrow)

    numbers, texts = ["page_id", "refers_to", "payload_bytes"], ["record_type", "url", "payload_digest"]
    order = [part.split()[0] for part in RECORDS.split(", ")]
    arrow = pa.schema([(c, pa.int64() if c in numbers else pa.string() if c in texts else pa.binary()) for c in order])
    archives = spark.read.parquet(f"{path}/files")
    # One task for each archive: their names alone would all fit into one.
    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, RECORDS)
