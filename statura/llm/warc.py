"""Web archives: pages written as WARC records, indexed by URL and read back.

A payload is stored once, in the response record of the smallest page id that
has it; the other pages with it get revisit records that refer to that one.
Each archive file comes with a run of index entries sorted by URL key and
time.  The runs are merged through loser trees, one key range per task, into
an index in which all captures of a URL stand together in order of time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statura.sources.files import open_input, open_output
from statura.sources.tables import read_table
from statura.sources.workdir import fresh_dir, staged

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 26  # compressed records read by one task
INDEX_ENTRIES = 1 << 18  # intended number of captures merged by one task
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
ENTRY = "url_key string, captured_at string, id long, archive string, offset long, length long"
ORDER = ["url_key", "captured_at", "id", "archive", "offset"]


def url_key(url: str | None) -> str:
    """Sorts the pages of a domain together: host labels from the top one down, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = parts.netloc.lower().rpartition("@")[2]
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def record(page_id: int | None, url: str | None, captured_at: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record; with ``refers_to`` a revisit, which keeps the HTTP header only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict[str, object]:
    """Fields of a record, with ``payload_bytes`` and, for a response, the checked ``payload``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields: dict[str, object] = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    fields["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response":
        if len(payload) != fields["payload_bytes"] or fields["WARC-Payload-Digest"] != f"sha1:{base32_sha1(payload)}":
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
        fields["payload"] = payload
    return fields


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs through a loser tree: one comparison per level for each entry."""
    runs = [run for run in runs if run]
    k = len(runs)
    at = [0] * k

    def first(a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; finished runs come last."""
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        return runs[a][at[a]] <= runs[b][at[b]]

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    champion = winners[1] if k > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[champion][at[champion]]
        at[champion] += 1
        node = (champion + k) // 2
        while node:
            if first(losers[node], champion):
                champion, losers[node] = losers[node], champion
            node //= 2


def write_archives(pages: DataFrame, out_dir: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", time_col: str | None = None) -> DataFrame:
    """Write every page and return the index, one row per capture.

    The files of the index, taken in order of name, are ordered by URL key, time and id.

    Null pages have an empty payload, pages without a time the start of 1970.
    Repeated rows are captures of their own; copies with a null id revisit the
    smallest id there is, or are all responses where there is none.
    """
    time = F.coalesce(F.date_format(F.to_utc_timestamp(time_col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_TIME)) if time_col else F.lit(UNKNOWN_TIME)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), time.alias("captured_at"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    firsts = staged(rows.groupBy("sha1").agg(F.min("id").alias("first")), "payloads")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, run = None, []

        def finished() -> pd.DataFrame:
            out.close()
            return pd.DataFrame(sorted(run), columns=ORDER[:3] + ["archive", "offset", "length"]).astype({"id": "Int64"})

        for batch in batches:
            for key, url, time, html, sha1, first in batch[["id", "url", "captured_at", "html", "sha1", "first"]].itertuples(index=False):
                if out is None:
                    path = f"{out_dir}/pages-{uuid.uuid4().hex}.warc.gz"
                    out, run, offset = open_output(path), [], 0
                key, first = (None if pd.isna(x) else int(x) for x in (key, first))
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                packer = zlib.compressobj(6, wbits=31)
                data = packer.compress(record(key, url, time, html.encode("utf-8"), digest, None if first == key else first)) + packer.flush()
                out.write(data)
                run.append((url_key(url), time, -1 if key is None else key, path, offset, len(data)))
                offset += len(data)
                if offset >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    runs = staged(rows.join(firsts, "sha1").mapInPandas(write, ENTRY), "runs")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[str, list[tuple]] = defaultdict(list)
        for batch in batches:
            for entry in batch.itertuples(index=False, name=None):
                parts[entry[3]].append(entry)
        entries = merged([sorted(run) for run in parts.values()])  # an exchange may swap the blocks of a run
        yield pd.DataFrame(entries, columns=["url_key", "captured_at", "id", "archive", "offset", "length"])

    ranges = max(1, -(-runs.count() // INDEX_ENTRIES))
    return staged(runs.repartitionByRange(ranges, *ORDER).mapInPandas(merge, ENTRY), "captures")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed record: id, url, payload_bytes, payload_digest, record_type, refers_to, html (null for revisits)."""

    def number(uri: object) -> int | None:
        return int(digits) if (digits := str(uri or "").strip("<>").rpartition(":")[2]) else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            found = []
            for archive, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if archive != path:
                    path, file = archive, open_input(archive)
                file.seek(offset)
                fields = parse(zlib.decompress(file.read(length), wbits=31))
                payload = fields.get("payload")
                found.append((
                    number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["payload_bytes"], str(fields["WARC-Payload-Digest"]).removeprefix("sha1:"),
                    fields["WARC-Type"], number(fields.get("WARC-Refers-To")), None if payload is None else payload.decode("utf-8"),
                ))
            frame = pd.DataFrame(found, columns=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])
            yield frame.astype({"id": "Int64", "refers_to": "Int64"})

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // READ_BYTES))
    in_file_order = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return in_file_order.mapInPandas(read, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages archived and read back: payload size and digest, and what each record refers to."""
    index = write_archives(read_table(spark, data_dir, "pages"), fresh_dir(spark, "archives"))
    return read_archives(index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
