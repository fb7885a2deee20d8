"""Tests that mixture targets match iterative reallocation and that sampling follows hash key order."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import lit, xxhash64

from shopwright.llm.mixing import mix_sources, plan_mixture
from shopwright.llm.queries import MIXTURE_CONFIG, source_mixture
from shopwright.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    split_words,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


def generate_skewed_rows():
    rng = Random(0)
    sources = ["big"] * 12 + ["Z", "a", "é", "😀", "￿", "", "-", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(400)),
    ]
    rows = [(n, rng.choice(sources), text) for n, text in enumerate(texts)]
    return [*rows, (-1, "wordless", None), (-2, "big", generate_text(rng, 3_000))]


def compute_reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_follows_targets(plan_df, rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes)
    plan_df = materialize(plan_df.withColumn("key", xxhash64("doc_id", lit(0))))
    assert collect_rows(plan_df, "doc_id", "size", "source_size", "target") == [
        (
            doc_id,
            len(split_words(text)),
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        for doc_id, source, text in sorted(rows)
    ]
    for source, docs in groupby(
        collect_rows(plan_df, "source", "key", "size", "taken"), itemgetter(0)
    ):
        _, _, lengths, sampled_counts = zip(*docs)
        assert abs(sum(sampled_counts) - targets[source]) <= 0.5
        epochs = [
            Fraction(*pair) for pair in zip(sampled_counts, lengths) if pair[1]
        ] or [0]
        assert epochs == sorted(epochs, reverse=True)
        assert epochs[0] <= min(2, epochs[-1] + 1)
        assert sum(epoch.denominator > 1 for epoch in epochs) <= 1


def test_sample_corpus_meets_source_targets(spark, medium_shop):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_sample_rows(medium_shop, "documents")
    ]
    assert_follows_targets(source_mixture(spark, medium_shop), rows)


def test_skewed_and_edge_case_sources_meet_targets(spark, as_if_large):
    rows = generate_skewed_rows()
    docs_df = make_df(spark, [*rows, *rows[:9], (None, "a", "nameless")], DOCS_SCHEMA)
    assert_follows_targets(
        plan_mixture(docs_df.withColumn("size", lit("")), **MIXTURE_CONFIG), rows
    )


@pytest.mark.parametrize(("partitions", "volume"), [(7, 1.5), (1, 0.2)])
def test_mixture_contains_exactly_the_planned_words(spark, partitions, volume):
    rows = generate_skewed_rows()
    config = MIXTURE_CONFIG | {"volume": volume}
    docs_df = make_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "'mine' AS epoch", "*", "1 AS part", "2 AS row"
    )
    mixed_df = materialize(mix_sources(docs_df.repartition(partitions), **config))
    assert mixed_df.columns == docs_df.columns

    texts = {doc_id: text for doc_id, _, text in rows}
    word_counts = Counter()
    for _, doc_id, _, text, *_ in collect_rows(mixed_df):
        assert texts[doc_id].startswith(text)
        assert (
            split_words(text)
            == split_words(texts[doc_id])[: len(split_words(text))]
            != []
        )
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(
        dict(collect_rows(plan_mixture(docs_df, **config), "doc_id", "taken"))
    )


@pytest.mark.parametrize(
    ("volume", "taken"), [(0.4, [9, 3, 0]), (1.6, [30, 18, 0]), (9, [30, 30, 0])]
)
def test_applies_per_source_weights_up_to_max_epochs(spark, volume, taken):
    docs_df = make_df(
        spark,
        [(n, name, "x " * 10) for n, name in enumerate(["a", None, "b"])],
        DOCS_SCHEMA,
    )
    plan_df = plan_mixture(docs_df, {"a": 3, None: 1}, volume, max_epochs=3)
    assert collect_rows(plan_df, "doc_id", "taken") == list(enumerate(taken))


@pytest.mark.parametrize("weights", [(), {}, (1, -1), {"a": -1}])
def test_rejects_empty_or_negative_weights(spark, weights):
    with pytest.raises(ValueError, match="(?i)weight"):
        plan_mixture(
            make_df(spark, [], "doc_id long, source string, text string"), weights
        )


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(make_df(spark, [], DOCS_SCHEMA), **MIXTURE_CONFIG).isEmpty()
