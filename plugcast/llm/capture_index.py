"""A two-level index of sorted text lines, modeled on the CDX capture indexes used by web archives.

Each line starts with a URL key with a reversed host, so a domain and its subdomains sort together. Lines
are globally sorted and written in compressed blocks. A sparse block index stores the first key, offset
and length of each block. A lookup binary-searches the block index, then reads and searches only the
matching blocks.

Each sorted partition is written as one file with its own block index, so no task has to hold the entire
index in memory, and the captures of a hot URL are spread across multiple files and tasks.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugcast.llm.frames import null_to_empty, url_host
from plugcast.llm.member_files import GzipMemberReader, MemberWriter
from plugcast.sources.folders import Folder

# Manifest with one row per index file: its key range, its name and the byte range of its block index.
_FILES_SCHEMA = pa.schema(
    {
        "first": pa.string(),
        "last": pa.string(),
        "name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_LINES_SCHEMA = pa.schema({"line": pa.string()})


def url_key(url: Column | str) -> Column:
    """Build a SURT-style sort key: ``https://www.a.example.org/b?c#d`` becomes ``org,example,a)/b?c``.

    The scheme, user info, ``www.`` prefix, ports 80 and 443, and fragment are dropped. A URL that is null
    or has no host is keyed by whichever components are present.
    """
    host = F.regexp_replace(
        F.substring_index(url_host(url), "@", -1), r"^www\.|:(80|443)\z", ""
    )
    port = F.regexp_extract(host, r":[0-9]+\z", 0)
    path_and_query = F.regexp_extract(
        null_to_empty(url), r"(?s)^(?:.*?://[^/?#]*)?/?([^#]*)", 1
    )
    hostname = F.left(host, F.length(host) - F.length(port))
    key = F.concat(
        _reverse_host(hostname), F.lit(")"), port, F.lit("/"), path_and_query
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def url_range(url: Column | str) -> list[Column]:
    """Return the ``low`` and ``high`` bounds that match all captures with this URL's key."""
    return [url_key(url).alias("low"), F.concat(url_key(url), F.lit("!")).alias("high")]


def domain_range(domain: Column | str) -> list[Column]:
    """Return the ``low`` and ``high`` bounds that match a domain and its subdomains.

    After the reversed domain, keys continue with ``)`` for the domain itself and ``,`` for subdomains.
    """
    prefix = _reverse_host(F.lower(null_to_empty(domain)))
    return [
        F.concat(prefix, F.lit(")")).alias("low"),
        F.concat(prefix, F.lit("-")).alias("high"),
    ]


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


@dataclass(frozen=True)
class CaptureIndex:
    """Writes and queries the capture index stored in ``folder``."""

    spark: SparkSession
    folder: str

    def write(self, lines_df: DataFrame, block_lines: int = 1000) -> None:
        """Index the ``line`` column. Each value is a ``url_key``, a space and a payload with no line breaks."""
        index_dir = self.folder

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = batched(
                (line for batch in batches for line in batch["line"].to_pylist()),
                block_lines,
            )
            block, block_index = next(blocks, None), []
            if not block:
                return
            with MemberWriter(index_dir, ".cdx.gz") as writer:
                while block:
                    offset, length = writer.add(
                        "".join(f"{line}\n" for line in block).encode()
                    )
                    block_index.append((_parse_line_key(block[0]), offset, length))
                    last_key, block = _parse_line_key(block[-1]), next(blocks, None)
                byte_range = writer.add(json.dumps(block_index).encode())
            yield pa.record_batch(
                [
                    [value]
                    for value in (block_index[0][0], last_key, writer.name, *byte_range)
                ],
                _FILES_SCHEMA,
            )

        sorted_df = (
            lines_df.select("line")
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        manifest_df = sorted_df.mapInArrow(
            write_partition, from_arrow_schema(_FILES_SCHEMA)
        )
        Folder(self.spark, f"{index_dir}/files").write_new(manifest_df)

    def lookup(self, ranges_df: DataFrame) -> DataFrame:
        """Return each ``line`` whose key is in ``[low, high)``, once per distinct matching range."""
        index_dir = self.folder
        # Safe to collect: the manifest has one row per sorted partition, regardless of the line count.
        manifest = sorted(
            map(tuple, self.spark.read.parquet(f"{index_dir}/files").collect())
        )
        first_keys = [entry[0] for entry in manifest]
        last_keys = [entry[1] for entry in manifest]

        def find_overlapping_files(lows: pa.Array, highs: pa.Array) -> pa.Array:
            bounds = zip(lows.to_pylist(), highs.to_pylist())
            file_ids = [
                list(range(bisect_left(last_keys, low), bisect_left(first_keys, high)))
                for low, high in bounds
            ]
            return pa.array(file_ids, pa.list_(pa.int32()))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            key_ranges = (row for batch in batches for row in batch.to_pylist())
            with GzipMemberReader(index_dir) as reader:
                for file_id, file_ranges in groupby(key_ranges, itemgetter("file")):
                    for lines in batched(
                        search_file(reader, *manifest[file_id][2:], file_ranges), 10_000
                    ):
                        yield pa.record_batch([lines], _LINES_SCHEMA)

        file_id_col = F.explode_outer(
            F.arrow_udf(find_overlapping_files, "array<int>")("low", "high")
        )
        file_ranges_df = (
            ranges_df.select("low", "high")
            .dropna()
            .distinct()
            .withColumn("file", file_id_col)
            .dropna()
        )
        file_ranges_df = file_ranges_df.repartition("file").sortWithinPartitions(
            "file", "low"
        )
        return file_ranges_df.mapInArrow(
            search_partition, from_arrow_schema(_LINES_SCHEMA)
        )


def search_file(
    reader: GzipMemberReader,
    file_name: str,
    offset: int,
    length: int,
    key_ranges: Iterator[dict],
) -> Iterator[str]:
    """Yield the lines of one file that match each key range. Ranges are sorted, so few blocks are re-read."""
    block_index = json.loads(reader.read(file_name, offset, length))
    first_keys = [entry[0] for entry in block_index]

    @lru_cache(maxsize=2)
    def read_block(block_id: int) -> list[str]:
        return (
            reader.read(file_name, *block_index[block_id][1:]).decode().split("\n")[:-1]
        )

    for key_range in key_ranges:
        low, high = key_range["low"], key_range["high"]
        for block_id in range(
            max(bisect_left(first_keys, low) - 1, 0), bisect_left(first_keys, high)
        ):
            lines = read_block(block_id)
            yield from lines[
                bisect_left(lines, low, key=_parse_line_key) : bisect_left(
                    lines, high, key=_parse_line_key
                )
            ]
