"""Web archives: writing pages as WARC records, and giving every record its own gzip member.

Crawlers often compress a whole archive as one gzip stream, which can only be read from its start.
``normalise_archives`` inflates each such file once and rewrites every record as a gzip member of its
own, next to a sidecar index that gives each record's offset and length, so that records can be read
one by one. Files are streamed; no task holds more than one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.files import delete_file, new_file, open_file
from logloom.llm.workers import let_import
from logloom.session import materialize, run_dir

_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_FILES = "path string, index string, records long"
_ID = "<urn:page:{}>"


def revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """(page, digest, refers_to): the pages whose payload an earlier page (by id) has too.

    Only ids and digests are moved; a payload shared by many pages is one row per task. Pages without
    an id, and payloads under ``least_bytes``, refer to nothing and nothing refers to them.
    """
    text = F.coalesce(payload, F.lit(""))
    own = pages.where(F.col(page_id).isNotNull() & (F.octet_length(text) >= least_bytes))
    own = own.select(F.col(page_id).alias("page"), F.sha1(text.cast("binary")).alias("digest"))
    first = own.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return own.join(first, "digest").where("page > refers_to").select("page", "digest", "refers_to").distinct()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length, and no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _ID.format(page_id or ""),
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Refers-To": _ID.format(refers_to), "WARC-Profile": _REVISIT} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write every page as a record, one gzip stream per task; returns (path, index, records) with no index yet.

    The list of revisits is stored first, so Spark knows its size and broadcasts it only when it is small.
    """
    let_import(pages.sparkSession)
    known = materialize(revisits(pages, page_id, payload, least_bytes), "revisits")
    text = F.coalesce(payload, F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), text.alias("payload"), F.sha1(text).alias("digest"))
    rows = rows.join(known, ["page", "digest"], "left")
    folder = run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = 0
        with new_file(folder, ".warc.gz") as (path, stream), gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=6, mtime=0) as out:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    out.write(record(page.page, page.url, page.payload, page.refers_to))
                    n += 1
        yield pd.DataFrame({"path": [path], "index": [None], "records": [n]})

    rows = rows.select(F.col("page").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    return materialize(rows.mapInPandas(write, _FILES), "archive-list")


def read_record(stream) -> tuple[dict[str, str], bytes, int] | None:
    """(header fields in lower case, header, bytes that follow it) at the stream's place; None at its end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record here: {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()).strip():
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, b"".join([*head, b"\r\n"]), int(fields["content-length"])


def normalise_archives(archives: DataFrame, own: bool = False) -> DataFrame:
    """Rewrite the gzip files named in the column ``path``; returns (path, index, records) of the new ones.

    ``own`` tells that this run made the files; they are then removed once they are rewritten.
    """
    let_import(archives.sparkSession)
    folder = run_dir(archives.sparkSession, "archives-by-record")

    def one(path: str) -> tuple[str, str, int]:
        n = 0
        with open_file(path) as raw, gzip.GzipFile(fileobj=raw) as whole, new_file(folder, ".warc.gz") as (to, out), new_file(folder, ".index.jsonl") as (index, lines):
            while found := read_record(whole):
                fields, head, left = found
                member, start = zlib.compressobj(6, zlib.DEFLATED, 31), out.tell()
                out.write(member.compress(head))
                while left:
                    part = whole.read(min(left, 1 << 20))
                    if not part:
                        raise EOFError(f"{path} ends within a record")
                    left -= len(part)
                    out.write(member.compress(part))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                entry = {"id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "offset": start, "length": out.tell() - start}
                lines.write(json.dumps(entry).encode() + b"\n")
                n += 1
        return to, index, n

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame([one(path)], columns=["path", "index", "records"])

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                delete_file(path)
            yield batch

    files = archives.select("path").repartition(max(archives.count(), 1))
    done = materialize(files.mapInPandas(rewrite, _FILES), "archive-list")
    if own:  # only now that the new files are all listed
        files.mapInPandas(remove, "path string").count()
    return done


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of every record, read by the index.

    Length and digest of a response are taken from its payload, those of a revisit from its header.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, index in zip(batch["path"], batch["index"]):
                with open_file(index) as lines, open_file(path) as stream:
                    rows, held = [], 0
                    for line in iter(io.BufferedReader(lines).readline, b""):
                        entry = json.loads(line)
                        stream.seek(entry["offset"])
                        rows.append(_page(io.BytesIO(zlib.decompress(stream.read(entry["length"]), 31))))
                        held += len(rows[-1][-1] or b"")
                        if held > 1 << 24 or len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    let_import(archives.sparkSession)
    kinds = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    columns = [kind.split()[0] for kind in kinds.split(", ")]
    return archives.select("path", "index").repartition(max(archives.count(), 1)).mapInPandas(read, kinds)


def _page(member) -> tuple:
    fields, _, length = read_record(member)
    http, _, payload = member.read(length).partition(b"\r\n\r\n")
    page = lambda name: fields[name][len("<urn:page:") : -1] or None if name in fields else None
    known = page("warc-record-id"), fields["warc-target-uri"], fields["warc-type"], page("warc-refers-to")
    if fields["warc-type"] == "revisit":
        size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        return *known, size, fields["warc-payload-digest"].removeprefix("sha1:"), None
    return *known, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload
