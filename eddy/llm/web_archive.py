"""Web archives: WARC records in ZIP packages, read back by byte ranges.

A package holds its records in a stored (not compressed again) member,
``archive/data.warc.gz``, each record compressed by itself, and their places in
``indexes/index.cdxj``.  A reader parses the package's directory, finds where
the members lie, and fetches single records by range; nothing is extracted.
Payloads that occur more than once are written once: the other records are
``revisit`` records that refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.common import spread_join
from eddy.session import cut_lineage

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 1000
MAX_PACKAGE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20  # neighbouring records are fetched together up to this size
DATE = "1970-01-01T00:00:00Z"  # the tables do not say when a page was fetched


def open_store(path: str):
    """File system and plain path of ``path``, which may be a URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


# ---- writing ----


def record(kind: str, name: str, uri: str, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the response's headers without its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head + (payload or b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:record:{name}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if kind == "revisit":
        fields["WARC-Refers-To"] = f"<urn:record:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for every row into packages in ``folder``, a shared one.

    Of records with equal payloads of at least 1,000 bytes, that with the
    largest key holds the payload and the others refer to it.  A null payload
    is empty, a null URL too.  Rows that repeat the largest key all hold it.
    Returns the packages' ``path`` and ``records``.  Each task writes files of
    its own names, and only those of tasks that ended are in the result.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(key).cast("string").alias("name"), F.col(key).alias("__order"), F.coalesce(F.col(url), F.lit("")).alias("uri"),
        body.alias("payload"), F.octet_length(body).alias("size"), F.sha1(body).alias("digest"),
    )
    holders = (
        rows.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("__order").alias("__holder"), F.count(F.lit(1)).alias("__n")).filter("__n > 1").drop("__n")
    )
    again = F.col("__holder").isNotNull() & ~F.col("__holder").eqNullSafe(F.col("__order"))
    ready = spread_join(rows, holders, "digest").select(
        "name", "uri", "size", "digest",
        F.when(again, F.col("__holder").cast("string")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
    )

    def package(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        rows = ((r for f in frames for r in f.itertuples(index=False)))
        done = []
        row = next(rows, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < MAX_PACKAGE_BYTES:
                        kind = "revisit" if row.refers_to else "response"
                        raw = gzip.compress(record(kind, row.name or "", row.uri, row.payload, row.size, row.digest, row.refers_to), 3)
                        member.write(raw)
                        place = {"offset": at, "length": len(raw), "filename": RECORDS}
                        index.append(f"{row.uri.split()[0] if row.uri.split() else '-'} {DATE} {json.dumps(place)}\n")
                        at += len(raw)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index).encode("utf-8", "replace"))
            done.append((f"{folder}/{path.rpartition('/')[2]}", len(index)))
        yield pd.DataFrame(done, columns=["path", "records"])

    return cut_lineage(ready.mapInPandas(package, "path string, records long"))


# ---- reading ----


class Member(NamedTuple):
    """A stored member of a ZIP package: where its bytes lie."""

    start: int
    size: int


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The stored members of a ZIP package, from its central or ZIP64 directory."""
    start = max(0, size - 65_557)  # the end record and the longest comment
    tail = _read(file, start, size - start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFFFFFF in (length, offset) or count == 0xFFFF:
        if end + start < 20:
            raise ValueError("its ZIP64 locator is missing")
        signature, _, at, _ = struct.unpack("<IIQI", _read(file, start + end - 20, 20))
        if signature != 0x07064B50:
            raise ValueError("its ZIP64 locator is missing")
        count, length, offset = struct.unpack_from("<QQQ", _read(file, at, 56), 32)
    directory, found, at = _read(file, offset, length), {}, 0
    for _ in range(count):
        signature, method, packed, plain, n_name, n_extra, n_comment, local = struct.unpack_from("<I6xH8xIIHHH8xI", directory, at)
        if signature != 0x02014B50:
            raise ValueError("its directory is damaged")
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        k = 0
        while k + 4 <= len(extra):  # ZIP64 sizes stand in the order of the fields that overflow
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            k += 4 + n
        if method == 0:
            n_name, n_extra = struct.unpack("<HH", _read(file, local + 26, 4))
            found[name] = Member(local + 30 + n_name + n_extra, packed)
    return found


def parse_record(raw: bytes) -> dict:
    """Fields of a compressed WARC record, with its ``payload`` (null in a revisit)."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    name = lambda field: (fields.get(field) or "").removeprefix("<urn:record:").removesuffix(">") or None
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {name('WARC-Record-ID')} is damaged")
    return {
        "record_id": name("WARC-Record-ID"), "record_type": kind, "target_uri": fields["WARC-Target-URI"],
        "payload_bytes": size, "payload_digest": digest, "refers_to": name("WARC-Refers-To"),
        "payload": payload if kind == "response" else None,
    }


def records(file: BinaryIO, size: int) -> Iterator[dict]:
    """All records of a package, fetched by the ranges that its index names."""
    found = members(file, size)
    index = _read(file, *found[INDEX]).decode("utf-8", "replace").splitlines()
    places = sorted((p["offset"], p["length"]) for p in (json.loads(x[x.index("{") :]) for x in index))
    start = found[RECORDS].start
    k = 0
    while k < len(places):
        first = last = k
        while last + 1 < len(places) and sum(places[last + 1]) - places[first][0] <= RANGE_BYTES:
            last += 1
        raw = _read(file, start + places[first][0], sum(places[last]) - places[first][0])
        for offset, length in places[first : last + 1]:
            at = offset - places[first][0]
            yield parse_record(raw[at : at + length])
        k = last + 1


def read_archives(archives: DataFrame, path: str = "path", payloads: bool = False) -> DataFrame:
    """One row for every record of the packages at ``path``, one task a package.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``payload_bytes``
    and ``payload_digest`` (both of the full payload, for revisits too),
    ``refers_to`` and, if asked for, ``payload``.  A damaged record raises.
    """
    columns = ["record_id", "record_type", "target_uri", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * payloads
    kinds = {"payload_bytes": "long", "payload": "binary"}

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for place in frame["path"]:
                store, plain = open_store(place)
                with store.open_input_file(plain) as file:
                    rows = []
                    for row in records(file, file.size()):
                        rows.append([row[c] for c in columns])
                        if len(rows) == 1000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                    yield pd.DataFrame(rows, columns=columns)

    return archives.select(F.col(path).alias("path")).mapInPandas(read, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
