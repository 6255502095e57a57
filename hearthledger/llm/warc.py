"""Web pages as WARC archives with a merged capture index.

Pages are written as WARC records by Spark's text writer, so archives can lie
in any store Spark reaches. Reading an archive gives a run of index entries
sorted by URL key and time. The runs are merged range by range: a loser tree
picks the smallest head of all runs, which yields the captures of each URL in
order of time over the whole index.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.session import work_dir
from hearthledger.sources.tables import stored

# An archive takes records until it has so many bytes; one archive is read at a time.
FILE_BYTES = 64 << 20
# Characters that an address may hold as they are, besides letters and digits.
_PLAIN = "%/:?#[]@!$&'()*+,;=~"
ENTRY = (
    "url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string"
)
_NAMES = [x.split()[0] for x in ENTRY.split(", ")]


def url_key(url: str) -> str:
    """Sort key that keeps a host's pages together: reversed host, then path and query in lower case."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _records(file_bytes: int):
    """WARC records as text, without the last line feed, which the writer adds, and the number of the task's archive that takes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = volume = 0
        for batch in batches:
            out, volumes = [], []
            for page_id, url, html, captured, digest, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "captured", "digest", "first")), strict=True):
                payload = html or ""
                size = len(payload.encode())
                head = [
                    "WARC/1.1",
                    f"WARC-Type: {'response' if first == page_id else 'revisit'}",
                    f"WARC-Record-ID: <urn:page:{page_id}>",
                    f"WARC-Date: {captured}",
                    f"WARC-Target-URI: {quote(url or '', safe=_PLAIN)}",
                    f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
                    f"X-Payload-Length: {size}",
                ]
                if first != page_id:
                    head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
                    payload, size = "", 0
                out.append("\r\n".join([*head, f"Content-Length: {size}", "", payload, "\r"]))
                volumes.append(volume)
                written += size + 500
                if written >= file_bytes:
                    written, volume = 0, volume + 1
            yield pa.record_batch([pa.array(out, pa.string()), pa.array(volumes, pa.int32())], names=["value", "volume"])

    return run


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write pages (page_id long, url, html, captured) as WARC files below ``path``, each closed once it holds ``file_bytes``.

    Of pages with equal payloads the one with the smallest page_id is stored;
    the others become revisit records that refer to it.
    """
    pages = pages.select("page_id", "url", "html", "captured", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    digests = pages.select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    refers = digests.join(firsts, "digest").select("page_id", "first").distinct()
    pages.join(refers, "page_id").mapInArrow(_records(file_bytes), "value string, volume int").write.partitionBy("volume").option("lineSep", "\n").text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """The headers and payload of each record of an archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        yield head, view[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _page(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of each archive, sorted."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            entries = []
            for head, payload in parse_archive(content.as_buffer().to_pybytes()):
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                size = int(head["X-Payload-Length"])
                if head["WARC-Type"] == "response":
                    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if found != digest or len(payload) != size:
                        raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                url = head["WARC-Target-URI"]
                refers = _page(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None
                entries.append((url_key(unquote(url)), head["WARC-Date"], _page(head["WARC-Record-ID"]), url, size, digest, head["WARC-Type"], refers, path.as_py()))
            entries.sort(key=lambda e: e[:3])
            yield _batch(entries)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.record_batch([pa.array([e[i] for e in entries], types[x.split()[1]]) for i, x in enumerate(ENTRY.split(", "))], names=_NAMES)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of entries with a loser tree.

    Each inner node keeps the loser of the match played there, so the next
    winner is found by replaying one path from its leaf to the top.
    """
    k = len(runs)
    iters = [iter(r) for r in runs]
    heads = [next(i, None) for i in iters]

    def less(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a][:3] < heads[b][:3])

    losers = [0] * max(k, 1)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (b, a) if less(b, a) else (a, b)
        return winner

    top = play(1) if k > 1 else 0
    while k and heads[top] is not None:
        yield heads[top]
        heads[top] = next(iters[top], None)
        node = (top + k) // 2
        while node:
            if less(losers[node], top):
                top, losers[node] = losers[node], top
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of the index, which arrive one after another."""
    rows = (tuple(r.values()) for batch in batches for r in batch.to_pylist())
    runs = [list(run) for _, run in groupby(rows, key=lambda e: e[-1])]
    out = []
    for entry in merge_runs(runs):
        out.append(entry)
        if len(out) == 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def capture_index(spark, path: str, range_rows: int = 50_000) -> DataFrame:
    """The index of all archives below ``path`` in order of URL key, time and page_id, in ranges of about ``range_rows``."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = stored(files.mapInArrow(_runs, ENTRY), "runs")
    ranges = max(1, -(-runs.count() // range_rows))
    order = ["url_key", "captured", "page_id"]
    return runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order).mapInArrow(_merged, ENTRY)


def archived(pages: DataFrame) -> DataFrame:
    """Archive pages (page_id long, url, html, captured) and return the index read back from the archives.

    ``captured`` is an ISO instant as text. A null html is an empty payload
    and a null url an empty one. Characters that no address may hold, such as
    spaces, are percent-encoded in url. Rows with a null page_id cannot be referred
    to and are left out. Repeated rows are archived as often as they occur.
    """
    path = work_dir(pages.sparkSession, "archives")
    write_archives(pages.where("page_id is not null"), path)
    return capture_index(pages.sparkSession, path)
