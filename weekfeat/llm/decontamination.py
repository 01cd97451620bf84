"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words at the 1s of a mask, so a substitution at a 0 leaves it unchanged. Documents and
benchmark items are joined on their seeds, and the context words of each hit are compared. Text is tokenized into
lowercase runs of letters and digits, so matching ignores case, punctuation and layout. Only DataFrame operations
are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import with_column_evaluated_once
from weekfeat.llm.execution import stored
from weekfeat.operators.joins import lookup_join, union_by_name

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding overlaps: ``window`` aligned words of which at most ``substitutions`` differ.

    The masks must be lossless: wherever the substitutions occur, some mask placement avoids them, so every overlap
    is found. An item shorter than the window is compared in full, with proportionally fewer substitutions, if a mask
    fits it. An item shorter than every mask is too short to indicate contamination and never matches.
    """

    masks: tuple[str, ...] = ("1101111", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if len(self.reach) > 63:
            raise ValueError("the words around a hit must fit the bits of a long")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def reach(self) -> range:
        """The offsets, relative to a seed's first word, that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


_DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = _DEFAULT_SEEDS,
    seeds_per_pass: int = 4_000_000,
) -> DataFrame:
    """Find overlaps between documents and benchmark items, with one row per document, item and alignment.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``doc_key``, ``item_id``, ``first_word`` and ``last_word``. Word positions are zero-based
    within the document, and ``doc_key`` distinguishes rows with a duplicate or null id.

    The corpus is never shuffled: its seeds are semi-joined to a broadcast of at most about ``seeds_per_pass``
    hashes, and only hits are processed further. A benchmark with more seeds takes more passes over the corpus.
    """
    item_seeds = _explode_seeds(benchmark.select("item_id", "text"), seeds).filter(
        "position + span <= size(words)"
    )
    window_size = F.least(F.size("words"), F.lit(seeds.window))
    min_matches = window_size - F.floor(
        window_size * seeds.substitutions / seeds.window
    )
    item_seeds = item_seeds.select(
        "seed",
        "item_id",
        F.col("position").alias("item_position"),
        _context_words(seeds).alias("item_words"),
        min_matches.alias("needed"),
    )
    item_seeds = stored(item_seeds.distinct(), "benchmark-seeds")
    n_passes = max(1, math.ceil(item_seeds.count() / seeds_per_pass))
    doc_seeds = _explode_seeds(
        docs.select("doc_id", _doc_key().alias("doc_key"), "text"), seeds
    )
    hits_by_pass = []
    for pass_index in range(n_passes):
        pass_seeds = (
            item_seeds.select("seed")
            .filter(F.pmod("seed", n_passes) == pass_index)
            .distinct()
        )
        hits = doc_seeds.join(F.broadcast(pass_seeds), "seed", "left_semi")
        hits = hits.select(
            "seed",
            "doc_id",
            "doc_key",
            "position",
            _context_words(seeds).alias("doc_words"),
        )
        # Materialize the hits: in one stage with verification, the per-word loop is too large for the JVM to compile.
        hits_by_pass.append(stored(hits, "seed-hits"))
    alignments = _verify_hits(
        union_by_name(hits_by_pass).join(item_seeds, "seed"), seeds
    ).groupBy("doc_id", "doc_key", "item_id", "shift")
    return alignments.agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    ).drop("shift")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = _DEFAULT_SEEDS
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the overlapping item count ``n_items`` for each row of ``docs``.

    ``overlap_words`` and ``item_id`` describe the longest overlap, with ties broken by the smallest ``item_id``.
    A null text on either side never matches. Duplicate rows and rows with a duplicate or null id are each evaluated
    on their own text; items with a null id count as one item.
    """
    overlap_length = F.col("last_word") - F.col("first_word") + 1
    by_item = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_key", "item_id")
        .agg(F.max(overlap_length).alias("length"))
    )
    by_document = by_item.groupBy("doc_key").agg(
        F.count("*").alias("n_items"),
        F.max("length").alias("longest"),
        F.min_by("item_id", F.struct(-F.col("length"), "item_id")).alias("item_id"),
    )
    return lookup_join(
        docs.select("doc_id", _doc_key().alias("doc_key")), by_document, ["doc_key"]
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("longest", F.lit(0)).cast("long").alias("overlap_words"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = _DEFAULT_SEEDS
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no benchmark item, with the schema unchanged."""
    contaminated_keys = stored(
        find_overlaps(docs, benchmark, seeds).select("doc_key").distinct(), "leaks"
    )
    return docs.join(
        contaminated_keys, _doc_key() == contaminated_keys["doc_key"], "left_anti"
    )


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per word ``position`` and mask, with the ``seed``, the mask's ``span`` and the hashed ``words``.

    In generated code all rows of a text share one array, which is not copied unless a caller shuffles it.
    """
    word_hashes = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    # An inner explode would make the planner tokenize each text a second time, to filter out the empty ones.
    positions = F.posexplode_outer("words").alias("position", "word")
    exploded = df.withColumn("words", word_hashes).drop("text").select("*", positions)
    seed_columns = [
        column
        for mask in seeds.masks
        for column in (
            F.lit(len(mask)),
            F.xxhash64(F.lit(int(mask, 2)), *map(_word_at, _mask_offsets(mask))),
        )
    ]
    return exploded.select(
        "*", F.stack(F.lit(len(seeds.masks)), *seed_columns).alias("span", "seed")
    )


def _word_at(offset: int) -> Column:
    """Return the word hash at ``position + offset``, or null if that is out of bounds."""
    return F.get("words", F.col("position") + offset)


def _context_words(seeds: SpacedSeeds) -> Column:
    return F.array(*map(_word_at, seeds.reach))


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the hits in a window with enough matching words, with the first and last match across such windows.

    ``equal`` is a bitmask in which bit i is set if the i-th context words of the document and the item match.
    """
    match_bits = [
        F.when(
            F.col("doc_words")[i] == F.col("item_words")[i], F.lit(1 << i).cast("long")
        ).otherwise(0)
        for i in range(len(seeds.reach))
    ]
    match_mask = F.lit(0).cast("long")
    for start in range(len(seeds.reach) - seeds.window + 1):
        window_bits = F.col("equal").bitwiseAND(((1 << seeds.window) - 1) << start)
        match_mask = match_mask.bitwiseOR(
            F.when(F.bit_count(window_bits) >= F.col("needed"), window_bits).otherwise(
                0
            )
        )
    compared_hits = with_column_evaluated_once(hits, "equal", sum(match_bits))
    verified_hits = compared_hits.withColumn("matched", match_mask).filter(
        "matched != 0"
    )
    lowest_bit = F.col("matched").bitwiseAND(-F.col("matched"))

    def highest_bit_to_position(bitmask: Column) -> Column:
        return F.col("position") + seeds.reach.start + F.length(F.bin(bitmask)) - 1

    return verified_hits.select(
        "doc_id",
        "doc_key",
        "item_id",
        (F.col("position") - F.col("item_position")).alias("shift"),
        highest_bit_to_position(lowest_bit).alias("first_word"),
        highest_bit_to_position(F.col("matched")).alias("last_word"),
    )
