"""Mix sources to target weights by sampling each up to its word budget in a seeded random order.

Only ids and sizes are sorted. Running sums are computed over range partitions, so neither a very
large source nor a very large number of sources is ever processed by a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shopwright.llm.support.identity import deduplicate_by_id
from shopwright.llm.support.tasks import (
    Columns,
    map_partitions,
    iter_chunks,
    with_computed_columns,
)
from shopwright.llm.support.words import Words
from shopwright.operators.joins import lookup_join
from shopwright.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from shopwright.operators.sizing import broadcast_if_small
from shopwright.sources.scratch import materialize

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document (`doc_id`, `source`, `text`).

    A budget of `volume` times the total word count is split across sources by weight. Each source
    is capped at `max_epochs` times its size, and any shortfall is redistributed among the others.
    A source is sampled in full epochs and then in seeded id hash order, up to its target rounded
    to the nearest word, so one of its documents may be truncated. Null is treated as a regular
    source, a source without a weight contributes nothing, and a null text has no words. Other
    columns are ignored. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the text that sorts last.

    Returns one row per document with `doc_id`, `source`, `size`, `source_size`, `target` (for its
    source) and `taken` (words sampled, including repeats).
    """
    if not weights:
        raise ValueError("A mixture needs at least one weight.")
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        or volume < 0
    ):
        raise ValueError("Weights and the volume cannot be negative.")
    docs = deduplicate_by_id(
        docs.select("doc_id", "source", "text"), "doc_id", "text", "source"
    )
    doc_sizes = with_computed_columns(
        docs,
        "text",
        lambda texts: {"size": Words.of(texts).starts.lengths},
        "size long",
    )
    # The label is a non-null join key that sorts the null source last.
    label = expr("coalesce(concat('+', source), '-')")
    doc_sizes = materialize(doc_sizes.drop("text").withColumn("label", label))
    source_targets = _compute_source_targets(doc_sizes, weights, volume, max_epochs)

    order = ["label", xxhash64("doc_id", lit(seed)), "doc_id"]
    doc_offsets = with_running_aggregates(
        doc_sizes, None, order, {"words_before": sum_before(col("size"))}
    )
    docs_with_targets = lookup_join(
        doc_offsets, source_targets, "label", spread_by="doc_id", origin=doc_sizes
    )
    return docs_with_targets.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "epochs * size + greatest(0, least(size, cut_at - words_before)) AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixture planned by `plan_mixture`, preserving all document columns.

    A document appears once per epoch with its original id. A partially sampled document appears
    once more, truncated after the last sampled word. Documents without words are dropped.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    plan = plan_mixture(docs, weights, volume, max_epochs, seed).where("taken > 0")
    plan = materialize(
        plan.selectExpr("doc_id", "taken DIV size AS whole", "taken % size AS part")
    )
    partial_plan = broadcast_if_small(plan.where("part > 0"))
    docs_to_truncate = docs.selectExpr("bigint(doc_id)", "text").join(
        partial_plan, "doc_id"
    )
    end_offsets = materialize(
        map_partitions(
            docs_to_truncate, _find_truncation_offsets, "doc_id long, part_bytes int"
        )
    )

    sampled_docs = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(plan), "doc_id"
    )
    repeated_docs = sampled_docs.join(
        broadcast_if_small(end_offsets), "doc_id", "left"
    ).withColumn("epoch", expr("explode(sequence(1, whole + int(part > 0)))"))
    text = expr(
        "if(epoch <= whole, row.text, string(substr(binary(row.text), 1, part_bytes)))"
    )
    return repeated_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's target word count, number of full epochs and running-sum cutoff."""
    sources = doc_sizes.groupBy("label", "source").agg(
        F.sum("size").alias("source_size")
    )
    offset_aggs = {
        "turn": count_before(),
        "source_start": sum_before(col("source_size")),
    }
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        weight = lit(list(map(float, weights)))[
            (col("turn") % len(weights)).cast("int")
        ]
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    sources = with_running_aggregates(sources, None, ["label"], offset_aggs)
    sources = materialize(sources.withColumns({"weight": weight, "most": capacity}))

    # Water-filling: sources saturate in order of capacity per unit weight. For each source, compute
    # the level (words per unit weight) that meets the budget if only the preceding sources are
    # saturated. The correct level is the maximum of these candidates.
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    saturation_aggs = {
        "dry_words": sum_before(col("most")),
        "dry_weight": sum_before(col("weight")),
    }
    order = [expr("most / weight"), "label"]
    saturation_totals = with_running_aggregates(
        sources.where("weight > 0"), None, order, saturation_aggs
    )
    remaining_weight = greatest("weight", lit(total_weight) - col("dry_weight"))
    candidate_level = (
        lit(total_words) * float(volume) - col("dry_words")
    ) / remaining_weight
    level = saturation_totals.agg(F.max(candidate_level)).first()[0] or 0.0

    source_targets = sources.withColumn("target", least(col("weight") * level, "most"))
    return materialize(
        source_targets.selectExpr(
            "label",
            "source_size",
            "target",
            "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) + source_start AS cut_at",
        )
    )


def _find_truncation_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for docs in iter_chunks(batches, "text"):
        words = Words.of(docs["text"])
        last_word_indices = words.starts.offsets[:-1] + docs["part"].to_numpy() - 1
        end_offsets = words.ends[last_word_indices] - words.texts.offsets[:-1]
        yield {"doc_id": docs["doc_id"], "part_bytes": end_offsets}
