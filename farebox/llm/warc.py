"""WARC archives compressed record by record with a Zstandard dictionary.

Each task writes its pages to files of its own in a shared folder.  A file
starts with a skippable frame that holds a dictionary, built from the first
records of that file, and goes on with one compressed frame per record, so
any reader of the format can open it and seek to a record.  A payload that
repeats is stored once; later pages refer to it with revisit records.

A manifest lists the files of finished tasks.  Files that a lost task left
behind are not in it and are never read.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from hashlib import sha256

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 256 << 20
ID = re.compile(r"<urn:page:(-?\d+)>")


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header of the page but not its payload."""
    name = f"<urn:page:{page['page_id']}>" if page["page_id"] is not None else f"<urn:uuid:{uuid.uuid4()}>"
    payload = page["html"].encode()
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", "", page["url"] or "") or name[1:-1],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records, or none where they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def _write_file(folder: str, records) -> dict | None:
    """Writes one archive from an iterator of records, up to FILE_BYTES of them."""
    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= SAMPLE_BYTES:
            break
    if not first:
        return None
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.warc.zst"
    files.create_dir(root, recursive=True)
    dictionary = _dictionary([record[:8192] for record in first])
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    written = 0
    with files.open_output_stream(f"{root}/{name}") as out:
        if dictionary:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for record in first:
            out.write(compressor.compress(record))
            written += 1
        while held < FILE_BYTES and (record := next(records, None)) is not None:
            out.write(compressor.compress(record))
            written += 1
            held += len(record)
    return {"path": f"{folder}/{name}", "n_records": written, "n_bytes": held}


def read_archive(path: str):
    """The records of one archive: (header fields, HTTP header, payload)."""
    files, place = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_stream(place) as source:
        start = source.read(8)
        dictionary, rest = None, start
        if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
            rest = b""
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
            _Joined(rest, source), read_across_frames=True
        )
        lines = io.BufferedReader(reader, 1 << 20)
        while lines.readline():  # the version line
            fields = {}
            while (line := lines.readline()) != b"\r\n":
                key, value = line.decode().rstrip("\r\n").split(": ", 1)
                fields[key] = value
            http, _, payload = lines.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            lines.read(4)
            yield fields, http.decode(), payload


class _Joined(io.RawIOBase):
    """A stream with some bytes put back in front."""

    def __init__(self, first: bytes, rest):
        self.first, self.rest = first, rest

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        if self.first:
            first, self.first = self.first, b""
            return first
        return self.rest.read(size)


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Adds the payload's digest and, for repeated payloads, the page that keeps it."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha2(payload, 256).alias("digest")
    )
    # Written first, so that Spark can split the pages of a frequent payload in the join below.
    repeated = stored(
        marked.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return marked.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes every page to archives in ``folder`` (a URI that all executors reach).

    ``pages`` has page_id, url and html; other columns are not read.  Null
    html is an empty payload, a null url is replaced by the record's name.
    Payloads of at least 100 bytes that repeat are stored with the smallest
    page_id; rows that repeat this very page are all stored.  ``date`` is the
    capture date written to the records.  Returns the manifest: path,
    n_records and n_bytes of each file.
    """

    def run(batches):
        records = (_record(page, date) for batch in batches for page in batch.to_pylist())
        while written := _write_file(folder, records):
            yield pa.RecordBatch.from_pylist([written])

    manifest = mark_revisits(pages).mapInArrow(run, "path string, n_records long, n_bytes long")
    return stored(manifest, "warc-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """The pages in the archives of a manifest, checked against their digests.

    Returns page_id, url, record_type, refers_to, payload_bytes,
    payload_digest (both of the full payload, for revisits too) and the
    payload where the record holds it.
    """

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from _page_batches(path)

    files = max(1, manifest.count())
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
        " payload_digest string, payload binary"
    )
    return manifest.select("path").repartition(files).mapInArrow(run, schema)


def _page_batches(path: str, most: int = 16 << 20):
    """Rows of one archive in batches of limited size."""
    rows, held = [], 0
    for fields, http, payload in read_archive(path):
        revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if not revisit and sha256(payload).hexdigest() != digest:
            raise ValueError(f"{path}: {fields['WARC-Record-ID']} does not match its digest")
        name, refers = ID.fullmatch(fields["WARC-Record-ID"]), ID.fullmatch(fields.get("WARC-Refers-To", ""))
        rows.append({
            "page_id": int(name[1]) if name else None,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": int(refers[1]) if refers else None,
            "payload_bytes": int(re.search(r"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest,
            "payload": None if revisit else payload,
        })
        held += len(payload)
        if held >= most or len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows, PAGES)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PAGES)


PAGES = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
