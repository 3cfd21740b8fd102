"""Web archives (WARC): writing records, reading them back, and assembling captures.

A capture is one fetched page: a response (or revisit) record, the request that led to it and metadata
about it. The records refer to each other by ``WARC-Concurrent-To``; ``assemble`` joins them into one
nested row per capture.

Archives are gzipped WARC files, written and read by Spark's text source with the record's start line as
the separator. So they are read record by record, whatever their size, and lie in any store that Spark
reaches. The first header of each record names its archive's warcinfo record; with that id in the
separator no payload can be taken for the start of a record. Archives of other tools have no such mark:
``read_any_archives`` joins payloads again that hold what looks like a record's start.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches, stored
from ledgerline.session import run_dir

VERSION = "WARC/1.1"

#: How the records of all versions begin.
RECORD_START = "WARC/1."
CRLF = "\r\n"

#: Payloads of fewer bytes are stored again each time instead of as a revisit.
MIN_REVISIT_BYTES = 1000

#: Columns of a record and the headers that hold them.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _start(archive: str) -> str:
    return f"{VERSION}{CRLF}WARC-Warcinfo-ID: <{archive}>{CRLF}"


def write_archives(records: DataFrame, path: str) -> str:
    """Write records as WARC files below ``path`` and return the archive's id, which reading needs.

    ``records`` has the columns of ``HEADERS`` (any may be missing or NULL; line breaks in them become
    spaces) and the binary ``block``; a NULL block is empty.
    """
    archive = f"urn:uuid:{uuid.uuid4()}"
    block = F.coalesce(F.col("block"), F.lit(b""))
    lines = [F.concat(F.lit(f"{header}: "), F.regexp_replace(F.col(column), r"[\r\n]+", " "), F.lit(CRLF))
             for column, header in HEADERS.items() if column in records.columns]
    head = F.concat(F.lit(_start(archive)), *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF * 2))
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")) \
        .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)
    return archive


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records below ``path``: the columns of ``HEADERS`` and ``block``.

    Raises if a record is shorter than its ``Content-Length``, as in a damaged file.
    """
    pieces = spark.read.option("lineSep", _start(archive)).text(path).where(F.length("value") > 0)
    head = F.substring_index("value", CRLF * 2, 1)
    headers = F.str_to_map(head, F.lit(r"\r\n"), F.lit(": "))
    rest = pieces.select(headers.alias("headers"), F.octet_length(head).alias("head_bytes"),
                         F.col("value").cast("binary").alias("value"))
    size = F.col("headers")["Content-Length"].cast("int")
    block = F.substring("value", F.col("head_bytes") + 5, size)
    whole = F.when(F.octet_length(block) == size, block).otherwise(
        F.raise_error(F.concat(F.lit("damaged WARC record "), F.col("headers")["WARC-Record-ID"])))
    return rest.select(*[F.col("headers")[header].alias(column) for column, header in HEADERS.items()],
                       whole.alias("block"))


def read_any_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files by any tool below ``path``: the columns of ``HEADERS`` and ``block``.

    Files may be gzipped, record by record or as a whole. Header names may have any case; of a repeated
    header the first counts. Raises for a record that is cut short or has no valid ``Content-Length``. Spark
    splits large uncompressed files, so there a payload that quotes a record's start can raise as well:
    compress such files.
    """
    small_batches(spark)
    pieces = spark.read.option("lineSep", RECORD_START).text(path)
    schema = ", ".join([*(f"{column} string" for column in HEADERS), "block binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _records(piece for batch in batches for piece in zip(*(c.to_pylist() for c in batch.columns)))
        for headers, block in found:
            values = [headers.get(header.lower()) for header in HEADERS.values()]
            yield pa.RecordBatch.from_arrays([*(pa.array([v], pa.string()) for v in values), pa.array([block], pa.binary())],
                                             [*HEADERS, "block"])

    return pieces.select(F.col("value").cast("binary").alias("value"), F.input_file_name().alias("file")).mapInArrow(run, schema)


def _records(pieces: Iterator[tuple[bytes, str]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from the pieces between record starts and the files they are from."""
    parts: list[bytes] = []
    headers: dict[str, str] = {}
    have, begin, need, file = 0, 0, None, None
    for piece, name in pieces:
        if parts and name != file:
            break
        file = name
        if not parts and not piece.strip():
            continue
        parts += [RECORD_START.encode(), piece] if parts else [piece]
        have = have + len(RECORD_START) + len(piece) if len(parts) > 1 else len(piece)
        if need is None:
            head, end, _ = b"".join(parts).partition(b"\r\n\r\n")
            if not end:
                continue
            headers, begin = _headers(head), len(head) + len(end)
            if not headers.get("content-length", "").isdecimal():
                raise ValueError(f"WARC record without a valid length in {file}")
            need = begin + int(headers["content-length"])
        if have >= need:
            yield headers, b"".join(parts)[begin:need]
            parts, need = [], None
    if parts:
        raise ValueError(f"damaged WARC record {headers.get('warc-record-id', '')} in {file}")


def _headers(head: bytes) -> dict[str, str]:
    """Values by lower-case header name; a line that begins with a blank continues the one before."""
    found: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), value.strip())
    return found


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: the main record's columns, and arrays ``requests`` and ``metadata``.

    Requests and metadata belong to the response or revisit that their concurrent-to id names. Crawlers
    also write it the other way, from the response to its request, with metadata on either; both are
    followed. Copies of a record (same id and type) count once. Records whose partner is missing are
    captures of their own, so none is lost; those have NULL in the main record's columns.
    """
    main = records.where(F.col("record_type").isin("response", "revisit", "resource"))
    side = (records.where(F.col("record_type").isin("request", "metadata"))
            .select("record_id", "concurrent_to", "record_type", F.struct("record_id", "target_uri", "date",
                                                                         "content_type", "block").alias("record"))
            .dropDuplicates(["record_id", "record_type"]))
    names = main.select(F.col("record_id").alias("capture"), "concurrent_to")
    links = names.select("capture", F.explode(F.array("capture", "concurrent_to")).alias("name")) \
        .where(F.col("name").isNotNull()).distinct()

    def belonging(records: DataFrame, links: DataFrame) -> DataFrame:
        """Records with the capture that their own id or the id they point to leads to, or else themselves."""
        own = links.select(F.col("name").alias("record_id"), F.col("capture").alias("by_own"))
        other = links.select(F.col("name").alias("concurrent_to"), F.col("capture").alias("by_other"))
        found = records.join(other, "concurrent_to", "left").join(own, "record_id", "left")
        return found.withColumn("capture", F.coalesce("by_other", "by_own")).drop("by_own", "by_other")

    requests = belonging(side.where("record_type = 'request'"), links)
    through_requests = requests.where(F.col("capture").isNotNull()).select("capture", F.col("record_id").alias("name"))
    metadata = belonging(side.where("record_type = 'metadata'"), links.union(through_requests).distinct())
    sides = requests.unionByName(metadata).groupBy(F.coalesce("capture", "concurrent_to", "record_id").alias("record_id")).agg(
        *[F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, F.col("record")))).alias(name)
          for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return main.dropDuplicates(["record_id"]).join(sides, "record_id", "full")


def page_records(pages: DataFrame) -> DataFrame:
    """The response or revisit, request and metadata records of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the HTML in UTF-8, empty for NULL. Of pages with equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes the one with the largest id has a response; the others revisit it.
    A page's records are named by its id and payload, without an id also by its URL, so a row that comes
    twice is one capture.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    facts = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    shared = stored(facts.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("sha1")
                    .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                    "warc-shared-payloads")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")) \
        .join(shared, "sha1", "left")

    def name(page: Column, kind: str) -> Column:
        address = F.when(page.isNull(), F.concat(F.lit(":"), F.sha1(F.col("url").cast("binary"))))
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("sha1"),
                        F.coalesce(address, F.lit("")), F.lit(f":{kind}>"))

    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                        F.octet_length("payload").cast("string"), F.lit(CRLF * 2)).cast("binary")
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")).cast("binary")
    none = F.lit(None).cast("string")

    def record(kind: Column, own: str, block: Column, content: str, main: bool) -> Column:
        return F.struct(
            kind.alias("record_type"), name(F.col("page_id"), own).alias("record_id"),
            (none if main else name(F.col("page_id"), "capture")).alias("concurrent_to"),
            (F.when(revisit, name(F.col("original"), "capture")) if main else none).alias("refers_to"),
            F.col("url").alias("target_uri"),
            (F.concat(F.lit("sha1:"), F.col("sha1")) if main else none).alias("payload_digest"),
            (F.when(revisit, F.lit(REVISIT_PROFILE)) if main else none).alias("profile"),
            F.lit(content).alias("content_type"), block.alias("block"))

    kept = F.when(revisit, response).otherwise(F.concat(response, F.col("payload")))
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)).cast("binary")
    return rows.select(F.inline(F.array(
        record(F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), "capture", kept,
               "application/http; msgtype=response", True),
        record(F.lit("request"), "request", request, "application/http; msgtype=request", False),
        record(F.lit("metadata"), "metadata", about, "application/warc-fields", False)))) \
        .withColumn("date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives below ``path``, read them back and return one row per page.

    Columns: ``page_id``; ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload;
    ``record_type``; ``refers_to``, for revisits the page whose response holds the payload; ``url``;
    ``requests`` and ``metadata``, the capture's other records as arrays.
    """
    spark = pages.sparkSession
    path = path or f"{run_dir(spark, 'warc')}/archives"
    records = payload_facts(read_archives(spark, path, write_archives(page_records(pages), path)))
    # The archives are read once. Payloads have served their purpose by now and are not stored again.
    small = F.when(F.col("record_type").isin("request", "metadata"), F.col("block"))
    captures = assemble(stored(records.withColumn("block", small), "warc-records"))

    def page(name: str) -> Column:
        return F.nullif(F.split_part(F.col(name), F.lit(":"), F.lit(3)), F.lit("")).cast("long")

    return captures.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                           page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"), "requests", "metadata")


def payload_facts(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and the hex ``payload_digest`` of the HTTP payload.

    Both are computed from the payload that a response carries. A revisit carries only the HTTP header,
    which tells the length; its digest is the one that its record names.
    """
    head = F.substring_index(F.col("block").cast("string"), CRLF * 2, 1)
    payload = F.substring("block", F.octet_length(head) + 5, F.octet_length("block"))
    told = F.regexp_extract(head, r"(?i)\r\ncontent-length: *(\d+)", 1)
    carried = F.col("record_type") == "response"
    return records.withColumns({
        "payload_bytes": F.when(carried, F.octet_length(payload).cast("long"))
        .otherwise(F.nullif(told, F.lit("")).cast("long")),
        "payload_digest": F.when(carried, F.sha1(payload)).otherwise(F.regexp_replace("payload_digest", "^sha1:", ""))})
