"""Write web archives and read them back, damaged ones too.

``write_archives`` stores pages as WARC 1.1 records, each a gzip member of its
own. Of pages with equal payloads the one with the largest id is stored whole;
the others are short revisit records that refer to it.

``read_archives`` checks every member and record. Where a check fails, it
searches for the next gzip member or ``WARC/`` version line that holds a valid
record, goes on there, and returns the skipped bytes as a gap, so nothing is
lost silently. Compressed and plain archives, and mixtures, are read alike.

A gzip member can hold many records. Those before and after a damaged one are
kept, and so are those that a broken member gives before its error. As that
error may show late, they must prove themselves by a digest.

A NULL payload is stored as an empty one and a NULL URL is left out. Rows that
repeat whole give one record each.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.staging import staged

#: Bytes of an archive, compressed. A longer record has an archive for itself.
ARCHIVE_BYTES = 16 << 20
#: Bytes of payloads handed over at once when reading.
BATCH_BYTES = 8 << 20

PAGE_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: A version line, fields with their continuation lines, and an empty line.
HEAD = re.compile(rb"WARC/1\.\d++\r\n((?:(?:[ \t]|[^\r\n:]++:)[^\r\n]*+\r\n)*+)\r\n")
#: Compressed bytes unpacked at once.
STEP = 65536

ARCHIVES = "path string, records long"
RECORDS = (
    "path string, start long, length long, gap string, record_type string, page_id long, url string,"
    " payload binary, payload_bytes long, payload_digest string, refers_to long"
)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# Writing


def with_references(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``pages`` with ``refers_to``: the page that an equal payload is kept for.

    Equal payloads are found on ids and digests alone. Only the pages that
    refer to another are joined back, on keys that no payload shares.
    """
    payload = F.sha1(F.coalesce(F.col(html), F.lit("")))
    narrow = pages.select(F.col(page_id).alias("_id"), payload.alias("_sha1"))
    kept = narrow.groupBy("_sha1").agg(F.max("_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = narrow.join(kept, "_sha1").where(F.col("_id") < F.col("refers_to")).distinct()
    return (
        pages.drop("refers_to")
        .withColumns({"_id": F.col(page_id), "_sha1": payload})
        .join(revisits, ["_id", "_sha1"], "left")
        .drop("_id", "_sha1")
    )


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as a gzip member."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write ``pages`` to archives in ``folder``; return their paths.

    Every attempt of a task writes files of its own, and only those of the
    attempt that ended well are in the result. ``folder`` can be a path or a
    URI that all executors reach.
    """

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        members: list[bytes] = []

        def close() -> pd.DataFrame:
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(b"".join(members))
            return pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(members)]})

        size = 0
        for part in parts:
            for key, at, text, kept in zip(part["id"], part["url"], part["html"], part["refers_to"]):
                made = member(
                    record(
                        None if pd.isna(key) else int(key), at, (text or "").encode("utf-8"), None if pd.isna(kept) else int(kept), date
                    )
                )
                if members and size + len(made) > ARCHIVE_BYTES:
                    yield close()
                    members, size = [], 0
                members.append(made)
                size += len(made)
        if members:
            yield close()

    # Ids travel as text, since pandas turns nullable integers into floats.
    rows = with_references(pages, page_id, html).select(
        F.col(page_id).cast("string").alias("id"), F.col(url).alias("url"), F.col(html).alias("html"), F.col("refers_to").cast("string")
    )
    return staged(rows.mapInPandas(write, ARCHIVES), "archives")


# Reading


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(rf"<{PAGE_ID}(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _agrees(stated: str, data: bytes) -> bool | None:
    """Whether ``data`` has the stated digest; None if that can't be checked."""
    name, _, value = stated.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    made, value = hashlib.new(name, data).digest(), value.strip().rstrip("=").lower()
    forms = (made.hex(), base64.b32encode(made).decode().rstrip("=").lower())
    return value in forms if len(value) in map(len, forms) else None


def parse_record(data: bytes, at: int, proven: bool = False) -> tuple[dict, int] | None:
    """The record at ``at`` and where it ends, or None if a check fails.

    Digests of unknown algorithms or encodings are not checked. With ``proven``,
    a record without a checked digest of its block fails too.
    """
    opening = HEAD.match(data, at)
    if opening is None:
        return None
    lines = opening[1].decode("utf-8", "replace").split("\r\n")
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not re.fullmatch(r"\d{1,18}", head.get("content-length", "")):
        return None
    start = opening.end()
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[start:end]
    agrees = _agrees(head.get("warc-block-digest", ""), block)
    if agrees is False or (proven and not agrees):
        return None
    http, payload = b"", block
    if head.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length: *(\d+)", http)
    revisit = head.get("warc-type") == "revisit"
    return {
        "record_type": head.get("warc-type"),
        "page_id": _number(head.get("warc-record-id")),
        "url": head.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "refers_to": _number(head.get("warc-refers-to")),
    }, end + 4


def _unpacked(data: bytes, at: int) -> tuple[bytes, int | None, bool]:
    """What the gzip member at ``at`` gives before it breaks off, its end if it is whole, and if it met no error."""
    reader, parts, view, to, step = zlib.decompressobj(31), [], memoryview(data), at, STEP
    while not reader.eof and to < len(data):
        before = reader.copy() if step > 1 else None
        try:
            parts.append(reader.decompress(view[to : to + step]))
            to += step
        except zlib.error:
            if before is None:
                return b"".join(parts), None, False
            # An error takes the output of its step along, so single bytes lead up to it.
            reader, step = before, 1
    return b"".join(parts), min(to, len(data)) - len(reader.unused_data) if reader.eof else None, True


def _source_end(data: bytes, at: int, length: int) -> int:
    """The end of the compressed bytes that the first ``length`` unpacked ones of the member at ``at`` come from."""
    reader, view = zlib.decompressobj(31), memoryview(data)
    while length > 0:
        part = view[at : at + STEP]
        length -= len(reader.decompress(part, length))
        at += len(part) - len(reader.unconsumed_tail)
    return at


def _scan(data: bytes, entry: Callable, marks: tuple[bytes, ...]) -> Iterator[tuple]:
    """Start, end and content of every valid entry, and of the bytes between, whose content is None.

    The next place of each mark is remembered, so the search passes over the data once.
    """
    at, lost, places = 0, None, dict.fromkeys(marks, -1)
    while at < len(data):
        found = entry(data, at)
        if found is None:
            lost = at if lost is None else lost
            for mark, place in places.items():
                if place <= at:
                    found_at = data.find(mark, at + 1)
                    places[mark] = found_at if found_at >= 0 else len(data)
            at = min(places.values())
            continue
        if lost is not None:
            yield lost, at, None
            lost = None
        yield at, found[1], found[0]
        at = found[1]
    if lost is not None:
        yield lost, len(data), None


def _entry(data: bytes, at: int) -> tuple[list[dict], int] | None:
    """The records of the member or plain record at ``at``, gaps between them, and its end; None without a valid one."""
    if data[at : at + len(GZIP)] != GZIP:
        found = parse_record(data, at)
        return found and ([found[0]], found[1])
    inside, end, sound = _unpacked(data, at)
    if end is not None and not inside:
        return [], end
    parts = list(_scan(inside, partial(parse_record, proven=not sound), (VERSION,)))
    last = max((stop for _, stop, one in parts if one), default=None)
    if last is None:
        return None
    if end is None:
        # Only what the last valid record was unpacked from surely belongs to this member.
        parts = [part for part in parts if part[1] <= last]
        end = _source_end(data, at, last - 1)
    return [one or {"gap": f"no valid record in unpacked bytes {start} to {stop}"} for start, stop, one in parts], end


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and a gap for all bytes between."""
    for start, end, found in _scan(data, _entry, (GZIP, VERSION)):
        for one in [{"gap": "no valid record"}] if found is None else found:
            yield one | {"start": start, "length": end - start}


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and gaps of the archives whose ``path`` is given.

    A row with ``gap`` set is a run of ``length`` bytes from ``start`` that
    holds no valid record, or a member of which the named unpacked bytes hold
    none; log or keep those. An archive is read whole, in a
    task of its own when there are as many tasks as archives.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path in part["path"]:
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_file(at) as source:
                    data = source.read()
                rows, size = [], 0
                for one in salvage(data):
                    rows.append(one | {"path": path})
                    size += len(one.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield _frame(rows, names)
                        rows, size = [], 0
                yield _frame(rows, names)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInPandas(read, RECORDS)


def losses(archives: DataFrame, found: DataFrame) -> DataFrame:
    """What ``found``, read from the written ``archives``, lacks: its gaps, and a row for each archive short of records."""
    read = found.groupBy("path").agg(F.count_if(F.col("gap").isNull()).alias("read"))
    missing = F.col("records") - F.coalesce("read", F.lit(0))
    short = archives.join(read, "path", "left").where(missing > 0).select("path", F.concat(missing, F.lit(" records missing")).alias("gap"))
    gaps = found.where(F.col("gap").isNotNull()).select("path", "start", "length", "gap")
    return gaps.unionByName(short, allowMissingColumns=True)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    for name in ("start", "length", "page_id", "payload_bytes", "refers_to"):
        frame[name] = frame[name].astype("Int64")
    return frame
