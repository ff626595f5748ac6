"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks, with DataFrame operations only.

1. The budget is split by weight. Each source's target is capped at ``max_epochs`` times its size, and the excess is
   redistributed.
2. A source's n-th block (zero-based) has the quotient target / (2n + 1), and blocks fill the mix in descending quotient
   order. The method is house-monotone, so any prefix of the shards is a fair apportionment: training can stop anywhere.
3. Each source's documents are shuffled by the seed and concatenated into a circular stream, from which its quota is
   read in blocks. No document repeats until its source is exhausted, and at most one per source is partially consumed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import settle
from landfall.llm.tape import compute_bucket_offsets, assign_buckets
from landfall.operators.ordering import number_rows

# Default block size. It is reduced if the mix would otherwise have too few blocks to match its targets closely.
BLOCK_SIZE = 512
MIN_BLOCKS = 100_000
# Generate candidate blocks in batches across the cluster to avoid skew, since one source may produce most of them.
_BIDS_PER_BATCH = 256

# Takes one row per ``source`` and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name, with None as the key for the null source. Unlisted sources are never sampled."""

    def add_weights(sources: DataFrame) -> DataFrame:
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = F.lit(list(by_name)).cast("array<string>")
        values = F.lit(list(by_name.values())).cast("array<double>")
        lookup = F.try_element_at(F.map_from_arrays(names, values), F.col("source"))
        return sources.withColumn(
            "weight",
            F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(lookup),
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights round-robin to the sources, sorted by code point with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
        ).frame
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            (F.col("rank") % len(cycle)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``sources`` has each source's size, weight, target and quota; ``blocks`` has the block order."""

    sources: DataFrame
    blocks: DataFrame
    block_size: int
    _laid_out: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        size: Column,
        weight_fn: WeightFunction,
        share: float = 1.0,
        max_epochs: int = 2,
        block_size: int | None = None,
        shard_blocks: int = 4096,
        seed: int = 0,
    ) -> Mix:
        """Plan a mix of ``share`` times the total ``size`` (words or tokens) of ``docs``, weighted by ``source``.

        The plan depends on the rows and the seed, not on row order or partitioning; ties are broken by ascending source
        name. A null source is treated as a separate source. A null or negative size or weight counts as 0, and such
        rows and sources are never sampled. Duplicate rows and rows with a null ``doc_id`` are treated like any other,
        but the order of rows with the same source, id and size is nondeterministic. If the sources cannot fill the
        budget, the mix is smaller; empty input yields an empty mix.
        """
        if (
            share < 0
            or min(max_epochs, shard_blocks, 1 if block_size is None else block_size)
            < 1
        ):
            raise ValueError(
                "share must not be negative; max_epochs, block_size and shard_blocks must be at least 1"
            )
        size = F.greatest(size.cast("long"), F.lit(0))
        # Wrap the source in a struct to get a null-safe join key.
        source_key = F.struct(F.col("source").cast("string").alias("source"))
        rows = docs.select(
            F.struct("*").alias("row"),
            source_key.alias("tape"),
            size.alias("size"),
            "doc_id",
        )
        rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
        bucketed = assign_buckets(rows, ["doc_id", "size"], ["tape"])
        buckets = settle(compute_bucket_offsets(bucketed, ["tape"]))

        source_sizes = buckets.groupBy("tape.source").agg(
            F.sum("bucket_size").alias("source_size")
        )
        weighted = settle(
            weight_fn(source_sizes).withColumn(
                "weight", F.greatest("weight", F.lit(0.0))
            )
        )
        targets, budget = _capped_targets(weighted, share, max_epochs)
        block_size = block_size or max(1, min(BLOCK_SIZE, int(budget // MIN_BLOCKS)))
        blocks = _allocate_blocks(
            targets, round(budget / block_size), block_size, max_epochs
        )
        blocks = blocks.withColumn("shard", F.expr(f"position div {shard_blocks}"))

        quotas = blocks.groupBy(source_key.alias("tape")).agg(
            F.sum("length").alias("quota")
        )
        sources = settle(
            targets.withColumn("tape", source_key)
            .join(quotas, "tape", "left")
            .fillna(0, ["quota"])
        )
        layout = bucketed.join(buckets.join(sources, "tape"), ["tape", "bucket"])
        layout = layout.withColumn("offset", F.col("bucket_start") + F.col("in_bucket"))
        return cls(sources.drop("tape"), blocks, block_size, layout)

    def shard_quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def documents(self) -> DataFrame:
        """Return each input row once, with ``size``, ``source_size``, ``target`` and ``taken`` (including repeats)."""
        added_columns = ("size", "source_size", "target", "taken")
        row = F.col("row")
        for name in added_columns:
            row = row.withField(name, F.col(name))
        return (
            self._laid_out.withColumn("taken", _sampled_size())
            .select(row.alias("row"))
            .select("row.*")
        )

    def rows(self) -> DataFrame:
        """Return whole input rows, each repeated as many times as it is sampled. Partial copies are rounded half up."""
        copies = F.coalesce(
            F.round(F.try_divide(_sampled_size(), F.col("size"))), F.lit(0)
        ).cast("int")
        return self._laid_out.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), copies))
        ).select("row.*")

    def pieces(self) -> DataFrame:
        """Return each block's document spans: ``length`` units from ``start`` of ``doc_id``, at ``block_offset``."""
        block_size = self.block_size
        sampled = self._laid_out.withColumn(
            "epochs", F.ceil(F.try_divide(_sampled_size(), F.col("size")))
        ).filter("epochs > 0")
        doc_epochs = sampled.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
        )
        doc_epochs = doc_epochs.withColumn(
            "at", F.col("epoch") * F.col("source_size") + F.col("offset")
        )
        block_index = F.explode(
            F.expr(f"sequence(at div {block_size}, (at + size - 1) div {block_size})")
        )
        doc_blocks = doc_epochs.select(
            "tape", "doc_id", "at", "size", block_index.alias("block")
        )
        spans = doc_blocks.join(
            self.blocks.withColumn("tape", F.struct("source")), ["tape", "block"]
        )
        block_start = F.col("block") * block_size
        start = F.greatest("at", block_start)
        end = F.least(F.col("at") + F.col("size"), block_start + F.col("length"))
        return spans.select(
            *("shard", "position", "source", "doc_id"),
            (start - block_start).alias("block_offset"),
            (start - F.col("at")).alias("start"),
            (end - start).alias("length"),
        )


def _sampled_size() -> Column:
    """Return the units sampled from a row: its size for each full epoch, plus its part of the final partial epoch."""
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_size = F.least(
        F.greatest(F.col("quota") % epoch_size - F.col("offset"), F.lit(0)), "size"
    )
    return (
        F.call_function("div", F.col("quota"), epoch_size) * F.col("size")
        + partial_size
    )


def _capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` column, and the sum of the targets.

    Uses water-filling: the allocation per unit of weight is raised until no further source reaches its cap. Each
    iteration runs one aggregation.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = (
            F.sum("source_size"),
            F.sum(cap),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        total, capacity, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_level = (
            (share * total - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight)), min(
                share * total, capacity
            )
        level = next_level


def _allocate_blocks(
    targets: DataFrame, num_blocks: int, block_size: int, max_epochs: int
) -> DataFrame:
    """Return the allocated blocks: ``source``, per-source ``block`` index, ``length`` and ``position`` in the mix.

    Candidate blocks are limited to a source's capacity, so the final block of its last epoch may be short.
    """
    eligible = targets.filter("target > 0").withColumn(
        "room", max_epochs * F.col("source_size")
    )
    eligible = eligible.withColumn("last", F.expr(f"(room - 1) div {block_size}"))
    # Explode in two stages to keep each array small regardless of source size.
    batches = eligible.withColumn("block", F.lit(0).cast("long"))
    for step in (_BIDS_PER_BATCH**2, _BIDS_PER_BATCH):
        batches = batches.withColumn(
            "block", F.explode(F.sequence("block", "last", F.lit(step)))
        )
        batches = batches.withColumn(
            "last", F.least("last", F.col("block") + step - 1)
        ).repartition("source", "block")
    candidates = batches.withColumn(
        "block", F.explode(F.sequence("block", "last"))
    ).select(
        "source",
        "block",
        F.least(F.col("room") - F.col("block") * block_size, F.lit(block_size)).alias(
            "length"
        ),
        (-F.col("target") / (2 * F.col("block") + 1)).alias("minus_quotient"),
    )
    ranked = number_rows(
        candidates, ["minus_quotient", "source", "block"], "position"
    ).frame
    return ranked.filter(F.col("position") < num_blocks).drop("minus_quotient")
