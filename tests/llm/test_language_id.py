"""Tests for language identification accuracy and fallback signals, using synthetic pages."""

from html import escape

import pytest
from pyspark.sql.functions import col

from marginwise.llm.language_id import identify_languages
from marginwise.llm.language_model import train_language_model
from marginwise.llm.queries import read_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_pages_df

ENGLISH_TEXT = "the weather was fine and they thought of nothing"
GERMAN_TEXT = "das wetter war schön und sie dachten an nichts"


def make_labelled_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("source", "lang")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (None, GERMAN_TEXT, "de"),
        (3, None, "de"),
        (4, "zzz", None),
    ]
    return train_language_model(make_labelled_df(spark, rows))


def test_identifies_held_out_texts_despite_incorrect_lang_attribute(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    is_held_out = col("doc_id") % 3 == 0
    ground_truth = {
        row.doc_id: row
        for row in docs.filter(is_held_out & (col("n_chars") > 400)).collect()
    }
    pages = [
        (n, f"http://h{n % 7}.com/", f"<html lang=fr>{escape(doc.text)}")
        for n, doc in ground_truth.items()
    ]
    predictions = identify_languages(
        make_pages_df(spark, pages), train_language_model(docs.filter(~is_held_out))
    )
    correct = [
        row.lang == ground_truth[row.page_id].lang for row in predictions.collect()
    ]
    assert len(correct) == len(ground_truth) and sum(correct) > 0.95 * len(correct)


def test_pages_without_text_fall_back_to_markup_host_domain_and_suffix(spark, model):
    known_pages = [(0, "http://www.haus.com/", f"<html lang=de>{GERMAN_TEXT}")] * 20
    known_pages += [(0, "http://house.com/", f"<html lang=en-GB>{ENGLISH_TEXT}")] * 30
    cases = [
        (1, "http://WWW.haus.com:80/x", None, "de"),
        (2, "http://new.haus.com/", "", "de"),
        (3, "http://unseen.at/", "", "de"),
        (4, "http://unseen.com/", "<html lang=' DE-ch'>", "de"),
        (5, "http://other.com/", "<html lang=tlh>", "en"),
        (6, "http://www.haus.com/", f"<html lang=de>{ENGLISH_TEXT * 5_000}", "en"),
        (None, None, None, "en"),
    ]
    predictions = identify_languages(
        make_pages_df(spark, [*known_pages, *cases]), model
    ).collect()
    assert len(predictions) == 57 and all(
        0.5 <= row.confidence <= 1 for row in predictions
    )
    assert_rows_equal(
        [
            (row.page_id, row.lang, row.text_lang)
            for row in predictions
            if row.page_id != 0
        ],
        [
            (page_id, lang, "en" if page_id == 6 else None)
            for page_id, _, _, lang in cases
        ],
    )


def test_handles_ties_empty_input_and_untrained_model(spark, model):
    blank_page = make_pages_df(spark, [(1, "http://a.com/", "")])
    assert_rows_equal(
        identify_languages(blank_page, model).select("lang", "confidence"),
        [("de", 0.5)],
    )
    assert identify_languages(make_pages_df(spark, []), model).isEmpty()
    untrained = train_language_model(make_labelled_df(spark, []))
    predictions = identify_languages(
        make_pages_df(spark, [(1, None, ENGLISH_TEXT)]), untrained
    )
    assert_rows_equal(predictions.select("lang"), [("und",)])
