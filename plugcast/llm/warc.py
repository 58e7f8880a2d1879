"""WARC 1.1 web archives, written in parallel and read through a capture index.

Each record is a separate gzip member, so it can be fetched with one range read. Payloads are
deduplicated: one page gets a response record that stores the payload, and the others get revisit
records whose index lines also include the location of that response.

The index is written last and is the source of truth for the archive's contents. A lost executor may
leave completed but unreported files in the folder; these orphan files are never read.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugcast.cluster import materialize, repartition_for_compute
from plugcast.llm.capture_index import CaptureIndex, domain_range, url_key, url_range
from plugcast.llm.frames import join_lookup, null_to_empty
from plugcast.llm.member_files import GzipMemberReader, MemberWriter
from plugcast.sources.folders import Folder

RESPONSE, REVISIT = "response", "revisit"

_LOCATION_FIELDS = {"filename": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_WRITE_RESULT_SCHEMA = pa.schema(
    {"url": pa.string(), "digest": pa.string(), "is_revisit": pa.bool_()}
    | _LOCATION_FIELDS
)
_CAPTURE_SCHEMA = from_arrow_schema(
    pa.schema(_LOCATION_FIELDS | {"original": pa.struct(_LOCATION_FIELDS)})
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHAR_RE = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 * 2**20
_READ_SPAN_BYTES = 2**18


@dataclass(frozen=True)
class WarcArchive:
    """WARC files and their index, stored in ``folder``, which must be accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 2**28,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per row of ``pages``. The archive folder must not already exist.

        The payload is ``html`` encoded as UTF-8, or empty if null. Among duplicate payloads of at least
        ``min_revisit_bytes``, the row with the largest ``page_id`` becomes the response; null ids sort
        lowest, and tied rows all become responses. A null id or URL is omitted from the record, and spaces
        and control characters in a URL are percent-encoded.
        """
        if Folder(self.spark, self.folder).exists():
            raise FileExistsError(self.folder)
        folder = f"{self.folder}/warc"
        captured_at = captured_at.astimezone(UTC)
        date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[start : start + 64]
                for batch in batches
                for start in range(0, len(batch), 64)
            )
            rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
            for first_row in rows:
                entries = []
                with MemberWriter(folder, ".warc.gz") as writer:
                    for row in chain([first_row], rows):
                        offset, length = writer.add(_serialize_record(row, date))
                        entries.append(
                            (
                                row["url"],
                                row["digest"],
                                bool(row["original"]),
                                offset,
                                length,
                            )
                        )
                        if writer.size >= file_bytes:
                            break
                *metadata, offsets, lengths = zip(*entries)
                yield pa.record_batch(
                    [*metadata, [writer.name] * len(entries), offsets, lengths],
                    _WRITE_RESULT_SCHEMA,
                )

        records = _resolve_revisits(pages, date, min_revisit_bytes)
        manifest = materialize(
            records.mapInArrow(write_files, from_arrow_schema(_WRITE_RESULT_SCHEMA)),
            "warc-records",
        )
        self.index.write(_build_cdxj_lines(manifest, captured_at), block_lines)

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read the records whose ``url_key`` matches that of any input ``url``, returning each record once.

        The result has ``page_id``, ``url``, ``record_type``, the full ``payload`` and, for revisits, the
        original page id in ``refers_to``.
        """
        return self._fetch(self.index.lookup(urls.select(*url_range("url"))))

    def read_domains(self, domains: DataFrame) -> DataFrame:
        """Read each record under any input ``domain`` or its subdomains once, with the schema of ``read_urls``."""
        return self._fetch(
            self.index.lookup(
                _drop_nested_domains(domains).select(*domain_range("domain"))
            )
        )

    def _fetch(self, index_lines: DataFrame) -> DataFrame:
        folder = f"{self.folder}/warc"

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records, buffered_bytes = [], 0
            with GzipMemberReader(folder) as reader, GzipMemberReader(
                folder
            ) as response_reader:
                read_response = lru_cache(maxsize=8)(
                    lambda *location: _parse_record(response_reader.read(*location))
                )
                for capture in (
                    capture for batch in batches for capture in batch.to_pylist()
                ):
                    record = _parse_record(
                        reader.read(
                            capture["filename"], capture["offset"], capture["length"]
                        )
                    )
                    if record["record_type"] == REVISIT:
                        response = read_response(*capture["original"].values())
                        record |= {
                            "refers_to": response["page_id"],
                            "payload": response["payload"],
                        }
                    records.append(record)
                    buffered_bytes += len(record["payload"]) + capture["length"]
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

        captures = index_lines.select(
            F.inline(F.array(F.from_json(F.split("line", " ", 3)[2], _CAPTURE_SCHEMA)))
        )
        # Co-locate adjacent records in one partition so that the task reads them in offset order.
        captures = captures.withColumn(
            "span", F.floor(F.col("offset") / _READ_SPAN_BYTES)
        )
        sorted_df = repartition_for_compute(
            captures, ["filename", "span"]
        ).sortWithinPartitions("filename", "offset")
        return sorted_df.mapInArrow(read_records, from_arrow_schema(_RECORDS_SCHEMA))


def _drop_nested_domains(domains: DataFrame) -> DataFrame:
    """Drop subdomains of other input domains, so that their index ranges do not overlap."""
    normalized = domains.select(F.lower(null_to_empty("domain")).alias("domain"))
    labels = F.split("domain", r"\.")
    suffixes = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    parents = normalized.withColumn("parent", F.explode(suffixes)).where(
        "parent != domain"
    )
    subdomains = parents.join(normalized.toDF("parent"), "parent", "left_semi")
    return normalized.join(subdomains, "domain", "left_anti")


def _resolve_revisits(pages: DataFrame, date: str, min_revisit_bytes: int) -> DataFrame:
    """Build the rows to write, setting ``original`` on each revisit to the record id of its response."""
    payload = null_to_empty("html").cast("binary").alias("payload")
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    rows = rows.withColumn("digest", F.sha1("payload"))
    record_hash = F.md5(
        F.to_json(F.struct("page_id", "url", "digest", F.lit(date).alias("date")))
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    rows = rows.withColumn("record_id", uuid)

    by_digest = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        F.col("digest").alias("key")
    )
    duplicates = by_digest.agg(
        F.max(F.struct("page_id", "record_id")).alias("response"),
        F.count("*").alias("n"),
    )
    duplicates = materialize(
        duplicates.where("n > 1").select("key", "response.*"), "shared-payloads"
    )

    def build_original_column(lookup_row: Column) -> dict[str, Column]:
        return {
            "original": F.when(
                ~lookup_row["page_id"].eqNullSafe(F.col("page_id")),
                lookup_row["record_id"],
            )
        }

    return join_lookup(rows, F.col("digest"), duplicates, build_original_column)


def _build_cdxj_lines(manifest: DataFrame, captured_at: datetime) -> DataFrame:
    """Build one CDXJ line per record: URL key, timestamp and a JSON object with the record's location."""
    revisits = manifest.where("is_revisit")
    responses = manifest.where("NOT is_revisit")
    locations = responses.groupBy("digest").agg(
        F.min(F.struct(*_LOCATION_FIELDS)).alias("original")
    )
    locations = materialize(
        locations.join(revisits.select("digest").distinct(), "digest"), "revisited"
    )
    captures = revisits.join(locations, "digest").unionByName(
        responses, allowMissingColumns=True
    )
    capture_json = F.to_json(F.struct("digest", *_CAPTURE_SCHEMA.names))
    timestamp = F.lit(f"{captured_at:%Y%m%d%H%M%S}")
    return captures.select(
        F.concat_ws(" ", url_key("url"), timestamp, capture_json).alias("line")
    )


def _serialize_record(row: dict, date: str) -> bytes:
    is_revisit = row["original"] is not None
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + (
        b"" if is_revisit else row["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"]
        and _INVALID_URI_CHAR_RE.sub(lambda match: quote(match[0]), row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["original"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2],
    }
