import functools
import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    reference_words,
    generate_text,
    create_texts_df,
)
from tests.support.comparing import assert_rows_equal
from tickloom.llm.common.sharded import Blocks
from tickloom.llm.katz import KatzModel, good_turing_discounts

START, END = " start", " end"


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.discounts = [
            good_turing_discounts([count_of_counts[n, count] for count in range(7)])
            for n in range(order)
        ]
        self.after = functools.cache(self.after)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [START] * (self.order - 1) + reference_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def after(self, context: tuple) -> tuple[dict[str, float], float]:
        counts = self.followers[context]
        discounted = {
            word: count * self.discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        probs = {
            word: count / (counts.total() + (discounted == dict(counts)))
            for word, count in discounted.items()
        }
        lower_order_mass = (
            math.fsum(self.chance(context[1:], word) for word in counts)
            if context
            else 0
        )
        return probs, (1 - math.fsum(probs.values())) / (1 - lower_order_mass)

    def chance(self, context: tuple, word: str) -> float:
        probs, backoff_weight = self.after(context)
        return probs.get(word) or backoff_weight * (
            self.chance(context[1:], word) if context else 1
        )

    def row(self, text: str | None) -> tuple:
        unigram_counts = self.followers[()]
        ngrams = self.events(text)
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        baseline_score = sum(
            math.log10((unigram_counts[word] + 0.5) / smoothed_total)
            for _, word in ngrams
        )
        score = sum(math.log10(self.chance(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            baseline_score,
            score,
        )


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 150, 90, 60, 45]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((2 * 300 / 1000 - 0.27) / (1 - 0.27))
    assert sum(
        (1 - discounts[count]) * count * count_of_counts[count] for count in range(7)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 10, 300, 0, 0, 0, 0]) == [1.0] * 7


@pytest.mark.parametrize("order", [1, 2, 3])
def test_edge_case_scores_match_reference_model(spark, tmp_path, small_blocks, order):
    rows = make_edge_case_rows() + [
        (1000 + seed, generate_text(seed, 300)) for seed in range(100, 140)
    ]
    documents = create_texts_df(spark, rows, "score", "n_tokens", "block", "shard")
    corpus = Blocks.write(
        documents.withColumn("held_out", (documents.doc_id % 4).eqNullSafe(0)),
        f"{tmp_path}/blocks",
    )
    KatzModel.train(corpus.without("held_out"), f"{tmp_path}/model", order)
    scores = KatzModel.load(spark, f"{tmp_path}/model").score(corpus)

    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is None or doc_id % 4], order
    )
    assert_rows_equal(
        scores.drop("held_out"),
        [(doc_id, "clash", "clash", *reference.row(text)) for doc_id, text in rows],
    )
    for context in [*list(reference.followers)[:12], ("never",) * (order - 1)]:
        assert sum(
            reference.chance(context, word)
            for word in [*reference.followers[()], " unknown"]
        ) == pytest.approx(1)


def test_scoring_does_not_shuffle_documents_or_model(spark, tmp_path):
    corpus = Blocks.write(
        create_texts_df(spark, [(1, "a b a b")] * 9), f"{tmp_path}/blocks"
    )
    scores = KatzModel.train(corpus, f"{tmp_path}/model").score(corpus)
    assert scores._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    assert_rows_equal(
        scores, [(1, *ReferenceKatz(["a b a b"] * 9, 2).row("a b a b"))] * 9
    )


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark, tmp_path):
    empty_corpus = Blocks.write(create_texts_df(spark, []), f"{tmp_path}/nothing")
    model = KatzModel.train(empty_corpus, f"{tmp_path}/model")
    assert model.score(empty_corpus).isEmpty()
    assert_rows_equal(
        model.score(
            Blocks.write(create_texts_df(spark, [(1, "a b")]), f"{tmp_path}/one")
        ),
        [(1, 3, 0, 0.0, 0.0)],
    )
