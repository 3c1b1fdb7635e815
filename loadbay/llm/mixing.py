"""Sample a corpus to target weights by allocating a token budget over a hierarchy such as
domain, language, source. Implemented entirely with DataFrame expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.llm.words import WORD
from loadbay.operators.joins import join_lookup
from loadbay.storage import ScratchSpace


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a label expression mapping documents to nodes, and node weights.

    Weights are relative to a node's siblings. They are looked up by node path (e.g. ``web/en``),
    then by label. Unlisted nodes and null labels use ``default``. A node with weight 0 receives
    no budget.
    """

    name: str
    label: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0


def count_words(text_col: str) -> Column:
    return F.regexp_count(text_col, F.lit(WORD))


class Mixture:
    """A sample of documents that fills a token budget according to hierarchical weights.

    The budget is ``total_tokens`` if set, otherwise ``share`` of the corpus's total ``n_tokens``.
    Each leaf is capped at ``max_epochs`` passes over its documents. Budget beyond a node's capacity
    is redistributed to its siblings, then to its parent's siblings once those are exhausted. A leaf
    fills its budget with full epochs, followed by the prefix of the next epoch's seeded order that
    best matches the remainder. The result depends on the ids and seed, not on partitioning.

    Null or negative token counts are treated as 0, and leaves with no tokens are not sampled. Null
    labels form a separate node. Rows in a leaf with the same ``doc_id`` (including null) are
    sampled together. An empty corpus produces an empty mixture.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        levels: Sequence[MixtureLevel],
        n_tokens: Column,
        *,
        total_tokens: int | None = None,
        share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        weights = [
            weight
            for level in levels
            for weight in (level.default, *level.weights.values())
        ]
        if not levels or max_epochs < 1 or min(share, total_tokens or 0, *weights) < 0:
            raise SetupError(
                "a mixture needs a level, an epoch, and no negative weight or budget"
            )
        self._docs = docs_df
        self._levels = levels
        self._seed = seed
        self._path = [f"level_{depth}" for depth in range(len(levels))]
        self._scratch = ScratchSpace(docs_df.sparkSession)
        token_count = F.greatest(n_tokens.cast("bigint"), F.lit(0)).alias("n_tokens")
        self._sizes, corpus_tokens = self._scratch.keep_measured(
            self._placed(token_count), F.sum("n_tokens")
        )
        budget = share * (corpus_tokens or 0) if total_tokens is None else total_tokens
        self._leaves = self._scratch.keep(self._allot(budget, max_epochs))
        self._cuts = self._scratch.keep(self._find_cuts())

    def budgets(self) -> DataFrame:
        """Return the labels, ``n_docs``, ``n_tokens`` and allocated ``budget`` of each leaf."""
        return self._leaves.select(*self._labels(), "n_docs", "n_tokens", "budget")

    def picks(self) -> DataFrame:
        """Return ``doc_id``, labels, ``n_tokens`` and ``epoch`` per sampled document and epoch."""
        return self._repeated(self._sizes).select(
            "doc_id", *self._labels(), "n_tokens", "epoch"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with their original columns, once per epoch they appear in."""
        return self._repeated(self._placed(F.struct("*").alias("row"))).select("row.*")

    def _placed(self, value: Column) -> DataFrame:
        labels = (
            level.label.cast("string").alias(name)
            for level, name in zip(self._levels, self._path)
        )
        return self._docs.select(F.col("doc_id").cast("bigint"), *labels, value)

    def _labels(self) -> list[Column]:
        return [
            F.col(name).alias(level.name)
            for level, name in zip(self._levels, self._path)
        ]

    def _weight(self, depth: int) -> Column:
        level = self._levels[depth]
        path_cols = self._path[: depth + 1]
        pairs = (
            (F.lit(label), F.lit(float(weight)))
            for label, weight in level.weights.items()
        )
        weight_map = F.create_map(*chain.from_iterable(pairs)).cast(
            "map<string,double>"
        )
        lookup_keys = F.array_join(F.array(*path_cols), "/", ""), F.col(path_cols[-1])
        return F.coalesce(
            *(F.try_element_at(weight_map, key) for key in lookup_keys),
            F.lit(level.default),
        )

    def _allot(self, budget: float, max_epochs: int) -> DataFrame:
        """Aggregate token capacity bottom-up, then allocate the budget top-down."""
        leaves_df = self._sizes.groupBy(*self._path).agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        nodes_df = self._scratch.keep(leaves_df).withColumn(
            "capacity", F.col("n_tokens") * max_epochs
        )
        level_dfs = []
        for depth in reversed(range(len(self._path))):
            weighted_df = nodes_df.withColumn("weight", self._weight(depth))
            level_dfs.insert(0, weighted_df)
            usable_capacity = F.sum(
                F.col("capacity") * (F.col("weight") > 0).cast("int")
            )
            nodes_df = weighted_df.groupBy(*self._path[:depth]).agg(
                usable_capacity.alias("capacity")
            )

        allocated_df = _allocate_budget(
            level_dfs[0].withColumn("to_share", F.lit(float(budget))), [], self._path[0]
        )
        for depth, level_df in enumerate(level_dfs[1:], 1):
            parent_cols = self._path[:depth]
            parent_df = self._scratch.sized(
                allocated_df.select(*parent_cols, F.col("budget").alias("to_share"))
            )
            allocated_df = _allocate_budget(
                join_lookup(level_df, parent_df, parent_cols),
                parent_cols,
                self._path[depth],
            )
        rounded_budget = F.round("budget").cast("bigint").alias("budget")
        return allocated_df.select(*self._path, "n_docs", "n_tokens", rounded_budget)

    def _find_cuts(self) -> DataFrame:
        """Compute ``whole_epochs`` and the partial epoch's ``last`` rank per leaf with a budget.

        A running sum over a whole leaf would run in a single task. Instead, ranks are split into
        about ``sqrt(n_docs)`` range buckets and pre-aggregated, so only the bucket totals and the
        bucket containing the cutoff need to be sorted.
        """
        leaves_df = self._leaves.filter(F.col("budget") > 0).select(
            *self._path,
            F.expr("budget div n_tokens").alias("whole_epochs"),
            (F.col("budget") % F.col("n_tokens")).alias("rest"),
            (63 - F.floor(F.log2("n_docs") / 2)).cast("int").alias("stretch_bits"),
        )
        bucket_keys = [*self._path, "stretch"]
        ranked_df = (
            join_lookup(self._sizes, leaves_df, self._path, "inner")
            .withColumn("rank", self._rank())
            .withColumn("stretch", F.expr("shiftright(rank, stretch_bits)"))
        )
        bucket_totals_df = ranked_df.groupBy(*bucket_keys, "rest").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        cutoff_buckets_df = (
            bucket_totals_df.withColumn(
                "wanted", F.col("rest") - _tokens_before(self._path, "stretch")
            )
            .filter(F.col("wanted").between(1, F.col("n_tokens")))
            .select(*bucket_keys, "wanted")
        )
        candidates_df = join_lookup(
            ranked_df, self._scratch.keep(cutoff_buckets_df), bucket_keys, "inner"
        )
        rank_totals_df = candidates_df.groupBy(*self._path, "rank", "wanted").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        midpoint = _tokens_before(self._path, "rank") + F.col("n_tokens") / 2
        cutoff_rank = F.max(F.when(F.col("middle") < F.col("wanted"), F.col("rank")))
        cutoffs_df = (
            rank_totals_df.withColumn("middle", midpoint)
            .groupBy(*self._path)
            .agg(F.coalesce(cutoff_rank, F.min("rank") - 1).alias("last"))
        )
        return join_lookup(leaves_df, self._scratch.keep(cutoffs_df), self._path)

    def _rank(self) -> Column:
        """Return a non-negative hash that orders documents within a leaf's partial epoch."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), "whole_epochs", "doc_id"), 1
        )

    def _repeated(self, labelled_df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            labelled_df, self._cuts, self._path, "inner", keys_from=self._sizes
        )
        in_partial_epoch = F.coalesce(self._rank() <= F.col("last"), F.lit(False))
        n_epochs = (F.col("whole_epochs") + in_partial_epoch.cast("int")).cast("int")
        epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))
        return joined_df.withColumn("epoch", F.explode(epochs))


def _allocate_budget(
    nodes_df: DataFrame, parent_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Allocate ``to_share`` among sibling nodes using weighted water-filling.

    Each node gets ``level * weight``, capped at its capacity. Nodes saturate in order of capacity
    per unit weight. Each node yields a candidate level by assuming that all earlier siblings are
    saturated, and the actual level is the maximum of these.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    sibling_window = Window.partitionBy(*parent_cols)
    asc_window = sibling_window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), label_col
    )
    desc_window = sibling_window.orderBy(
        F.try_divide(capacity, weight).desc_nulls_first(), F.desc(label_col)
    )
    remaining_budget = F.col("to_share") - (F.sum(capacity).over(asc_window) - capacity)
    candidates_df = nodes_df.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(desc_window))
    )
    fill_level = F.coalesce(F.max("level").over(sibling_window), F.lit(0.0))
    return candidates_df.withColumn("budget", F.least(capacity, fill_level * weight))


def _tokens_before(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("n_tokens").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("n_tokens")
