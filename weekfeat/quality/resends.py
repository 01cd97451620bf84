"""Detect duplicate files resent by a feed, whose rows would otherwise be double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.operators.joins import lookup_join
from weekfeat.operators.series import Series
from weekfeat.session import materialize
from weekfeat.sources.files import Deliveries
from weekfeat.sources.lines import FILE_KEYS, union_datasets

_CANDIDATE_MATCH_KEYS = ("dataset", "feed_id", "line_count", "checksum")
_DIGEST_WORDS = {"digest_high": 1, "digest_low": 16}


def find_resent_files(deliveries: Deliveries) -> DataFrame:
    """Return files with the same lines, in the same order, as an earlier file from the same feed and dataset.

    ``deliveries.ids`` must include ``feed_id`` and ``landed_at``. An order-independent checksum rules out most files
    without shuffling their lines. Only the remaining candidates have their lines numbered for a SHA-256 digest.
    """
    lines = union_datasets(deliveries.lines, deliveries.lines)
    checksums = lines.groupBy(*FILE_KEYS).agg(
        F.expr("count(*) AS line_count"), F.expr("bit_xor(xxhash64(line)) AS checksum")
    )
    files = materialize(checksums.join(deliveries.ids, "delivery_id"), "file-checksums")
    duplicate_keys = files.groupBy(*_CANDIDATE_MATCH_KEYS).count().filter("count > 1")
    candidates = lookup_join(files, duplicate_keys, _CANDIDATE_MATCH_KEYS, "left_semi")
    digests = _ordered_digests(lookup_join(lines, candidates, FILE_KEYS, "left_semi"))
    hashed = materialize(candidates.join(digests, list(FILE_KEYS)), "file-digests")
    join_keys = [*_CANDIDATE_MATCH_KEYS, *_DIGEST_WORDS]
    originals = hashed.groupBy(*join_keys).agg(
        F.expr("min(struct(landed_at, delivery_id)).delivery_id AS original_id")
    )
    return (
        lookup_join(hashed, originals, join_keys, "inner")
        .filter("delivery_id != original_id")
        .select(*FILE_KEYS, "feed_id", "original_id", "line_count")
    )


def _ordered_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 120-bit digest of each file's lines, ignoring gaps in line numbers."""
    file_series = Series(FILE_KEYS, ["line_no"], F.shiftright("line_no", 16))
    hashed = lines.selectExpr(
        *FILE_KEYS, "line_no", "unhex(sha2(line, 256)) AS line_hash"
    )
    return (
        file_series.running(hashed, "sum", {"place": F.lit(1)})
        .withColumn(
            "digest",
            F.expr(
                "sha2(concat(line_hash, CAST(CAST(place AS STRING) AS BINARY)), 256)"
            ),
        )
        .groupBy(*FILE_KEYS)
        .agg(
            *[
                F.expr(
                    f"bit_xor(CAST(conv(substr(digest, {start}, 15), 16, 10) AS BIGINT)) AS {name}"
                )
                for name, start in _DIGEST_WORDS.items()
            ]
        )
    )
