from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import make_edge_case_rows, generate_text, create_texts_df
from tickloom.llm.language import (
    TextModel,
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)

LANGUAGES = ("en", "de", "fr")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for seed in range(30)
        for lang in LANGUAGES
    ] + [(None, "x"), ("en", None)]
    return TextModel.train(spark.createDataFrame(rows, "lang string, text string"))


@pytest.fixture(scope="module")
def fused(spark, model):
    """Return predictions for three monolingual sites (one declaring the wrong language) and per-signal test rows."""
    sites = {
        "en": ("https://news.example.com/", "en-GB"),
        "de": ("a.blog.example:80", "en"),
        "fr": ("shop.test", None),
    }
    rows = [
        (lang, generate_text(100 + seed, 40, lang), *site)
        for lang, site in sites.items()
        for seed in range(60)
    ]
    rows += [
        ("by host", "404", "http://user@A.blog.example./x?y", None),
        ("by domain", "404", "https://new.blog.example/", None),
        ("by suffix", "404", "https://example.at", None),
        ("by declaration", None, None, "FR-ca"),
        ("against the host", generate_text(1, 40, "fr"), "a.blog.example", "de"),
        (
            "foreign script",
            "это совсем другой язык и другой алфавит",
            "shop.test",
            "fr",
        ),
    ]
    signals_df = spark.createDataFrame(
        rows, "name string, text string, address string, declared string"
    )
    return identify_languages(signals_df, model, wanted=["en", "fr"]).collect()


def test_identifies_unambiguous_texts_and_keeps_target_languages(fused):
    actual = {
        (row.name, row.language, row.kept) for row in fused if row.name in LANGUAGES
    }
    assert actual == {("en", "en", True), ("de", "de", False), ("fr", "fr", True)}


@pytest.mark.parametrize(
    ("name", "language", "kept"),
    [
        ("by host", "de", False),
        ("by domain", "de", False),
        ("by suffix", "de", False),
        ("by declaration", "fr", False),
        ("against the host", "fr", True),
        ("foreign script", "und", False),
    ],
)
def test_each_signal_contributes_to_prediction(fused, name, language, kept):
    assert [(row.language, row.kept) for row in fused if row.name == name] == [
        (language, kept)
    ]


def test_confidence_decreases_from_host_to_domain_to_suffix(fused):
    confidence = {row.name: row.confidence for row in fused}
    assert confidence["by host"] > confidence["by domain"] > confidence["by suffix"]


def test_strips_html_markup_from_text(spark):
    html = """<HTML class=a xml:lang='de-AT'><script>var p = "</p>";</script><!-- <b>x --><p>Ein&nbsp;Wort<style>p{"""
    pages = spark.createDataFrame(
        [(html, "u"), (None, None), ("<p lang=fr>a < b", "")], "html string, url string"
    )
    actual = [
        ((row.text or "").split(), row.declared)
        for row in extract_page_signals(pages).collect()
    ]
    assert actual == [(["Ein", "Wort"], "de"), ([], None), (["a", "<", "b"], None)]


def test_assigns_language_to_every_edge_case_row(spark, model):
    documents = create_texts_df(
        spark,
        make_edge_case_rows(),
        "source",
        "language",
        "kept",
        "vote",
        "host",
        "row",
    )
    actual = identify_languages(extract_document_signals(documents), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(
        row.language in model.languages
        and 0 < row.confidence <= 1
        and row.vote == "clash"
        for row in actual
    )


def test_tie_is_undetermined_and_empty_input_returns_no_rows(spark, model):
    blank_text_df = extract_document_signals(
        create_texts_df(spark, [(1, "")], "source")
    )
    assert identify_languages(blank_text_df, model).select(
        "language", "confidence"
    ).first() == ("und", 0.25)
    empty_df = blank_text_df.withColumn("lang", lit("en")).limit(0)
    assert identify_languages(empty_df, TextModel.train(empty_df)).isEmpty()
