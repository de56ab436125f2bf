"""Web pages in WARC archives, found through a two-level index.

Captures are sorted by their key, the URL with its host reversed ("com,example)/path"), so that a
site's pages lie together.  Each task writes one archive and one index file beside it: the index lines
in compressed blocks, and a sparse directory with the first key of every block.  A lookup finds the
file by its first and last key, the block by a binary search in the directory, and then reads only
that block and the records that it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.links import settled
from lakeward.llm.stores import open_store

BLOCK_CAPTURES = 500
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def capture_key(url: str | None) -> str:
    """The URL with its host reversed and in lower case, without scheme and fragment."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # a malformed host or port
        return f")/{url}"
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has headers only and names the record with its payload."""
    revisit = refers_to is not None
    body = b"" if revisit else _HTTP + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {''.join((url or '').splitlines())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of one record; the digest of a payload that is there is computed again."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    number = {k: None if v == "<urn:page:None>" else int(v.rpartition(":")[2].rstrip(">")) for k, v in fields.items() if v.startswith("<urn:page:")}
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if kind == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if payload_digest(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": number["WARC-Record-ID"],
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": number["WARC-Refers-To"] if kind == "revisit" else None,
        "url": fields.get("WARC-Target-URI", ""),
        "payload": payload,
    }


def write_archives(pages: DataFrame, root: str, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Write every page as a WARC record under ``root``; returns the index files with their first and last keys.

    Of pages with equal payloads the one with the largest key is a response, the others revisit it.
    Null pages have an empty payload, and pages without a key are responses.  Files have fresh names, so a task that runs twice harms
    nothing: only files in the returned table count.
    """
    surt = F.udf(capture_key, "string", useArrow=True)
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(F.col(page), F.lit("")).alias("html"))
    digests = settled(rows.select("id", surt("url").alias("surt"), F.sha1("html").alias("digest")))
    full = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = digests.join(full, "digest").filter("id < refers_to").distinct()
    # Pages move once, into the archive's order.  What a page revisits comes as a small row just before it.
    ordered = (
        rows.select(surt("url").alias("surt"), "id", "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
        .unionAll(revisits.select("surt", "id", F.lit(None), F.lit(None), "digest", "refers_to"))
        .repartitionByRange("surt", "id").sortWithinPartitions("surt", "id", F.col("digest").desc_nulls_last())
    )

    def with_references(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Pages with what they revisit, from rows that say so and then the pages of the same place."""
        place, known = None, {}
        for surt, page_id, url, html, digest, refers_to in (tuple(x.as_py() for x in row) for row in rows):
            if (surt, page_id) != place:
                place, known = (surt, page_id), {}
            if digest:
                known[digest] = refers_to
            else:
                payload = html.encode("utf-8", "surrogatepass")
                yield surt, page_id, url, payload, known.get(hashlib.sha1(payload).hexdigest()) if known else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = with_references(row for batch in batches for row in zip(*batch.columns, strict=True))
        first = next(rows, None)
        if first is None:
            return
        store, folder = open_store(root)
        store.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}"
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []
        with store.open_output_stream(f"{folder}/{name}.warc.gz", compression=None) as archive, store.open_output_stream(
            f"{folder}/{name}.index", compression=None
        ) as index:

            def block() -> None:
                packed = zlib.compress("\n".join(lines).encode())
                directory.append((json.loads(lines[0])[0], index.tell(), len(packed)))
                index.write(packed)
                lines.clear()

            last = ""
            for surt, page_id, url, payload, refers_to in chain([first], rows):
                record = gzip.compress(_record(page_id, url, payload, refers_to), 1, mtime=0)
                lines.append(json.dumps([surt, archive.tell(), len(record)]))
                archive.write(record)
                last = surt
                if len(lines) == BLOCK_CAPTURES:
                    block()
            if lines:
                block()
            packed = zlib.compress(json.dumps(directory).encode())
            index.write(packed + len(packed).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pydict({"file": [name], "first": [directory[0][0]], "last": [last]})

    return settled(ordered.mapInArrow(run, "file string, first string, last string"))


class _Index:
    """One index file, of which only the directory and the blocks asked for are read."""

    def __init__(self, root: str, name: str):
        store, folder = open_store(root)
        self._lines = store.open_input_file(f"{folder}/{name}.index")
        self._records = store.open_input_file(f"{folder}/{name}.warc.gz")
        end = self._lines.size() - 8
        size = int.from_bytes(self._lines.read_at(8, end), "little")
        self._directory = json.loads(zlib.decompress(self._lines.read_at(size, end - size)))
        self._keys = [entry[0] for entry in self._directory]
        self._block: tuple[int, list] = (-1, [])

    def _captures(self, block: int) -> list:
        if self._block[0] != block:
            _, offset, size = self._directory[block]
            self._block = block, [json.loads(x) for x in zlib.decompress(self._lines.read_at(size, offset)).split(b"\n")]
        return self._block[1]

    def find(self, key: str) -> Iterator[dict]:
        """The records with this key, which may go on in the next blocks."""
        for block in range(max(0, bisect_left(self._keys, key) - 1), bisect_right(self._keys, key)):
            captures = self._captures(block)
            for surt, offset, size in captures[bisect_left(captures, [key]) :]:
                if surt != key:
                    break
                yield read_record(gzip.decompress(self._records.read_at(size, offset)))


_FIELDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"


def look_up(files: DataFrame, root: str, urls: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every capture of the ``urls`` (one column), each once, whatever spelling of the URL asks for it.

    ``files`` is what ``write_archives`` returned.  Its rows are sent to all tasks: one for each file
    of the archive.
    """
    parts = sorted((r["first"], r["last"], r["file"]) for r in files.collect())
    firsts, lasts, names = ([p[i] for p in parts] for i in range(3))

    def holders(url: str | None) -> list[str]:
        key = capture_key(url)
        return names[bisect_left(lasts, key) : bisect_right(firsts, key)]

    wanted = (
        urls.toDF("url").withColumn("surt", F.udf(capture_key, "string", useArrow=True)("url"))
        .withColumn("file", F.explode(F.udf(holders, "array<string>", useArrow=True)("url")))
        .select("file", "surt").distinct().repartition(max(1, len(names)), "file").sortWithinPartitions("file", "surt")
    )
    fields = _FIELDS + (", payload binary" if with_payload else "")
    columns = [f.split()[0] for f in fields.split(", ")]
    kinds = pa.schema([(c, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]) for c, f in zip(columns, fields.split(", "), strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ((f.as_py(), s.as_py()) for batch in batches for f, s in zip(*batch.columns, strict=True))
        for name, group in groupby(keys, key=lambda x: x[0]):
            index, found, held = _Index(root, name), [], 0
            for _, key in group:
                for record in index.find(key):
                    found.append({c: record[c] for c in columns})
                    held += len(record["payload"] or b"") if with_payload else 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, kinds)
                        found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, kinds)

    return wanted.mapInArrow(run, fields)
