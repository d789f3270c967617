"""Learned operators on held-out rows of the bundled tables, and on odd ones."""

import pytest

from tabloom.core import read_table
from tabloom.llm import jobs
from tabloom.llm.language_id import CrossParser, identify_language
from tabloom.llm.quality_classifier import score_quality
from tabloom.llm.toxicity import score_toxicity


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_languages_of_unseen_documents(spark, tables):
    out = jobs.document_languages(spark, tables).join(read_table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    held = out.where("held_out").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.98 and held.score.between(0, 1).all()


@pytest.mark.parametrize("job, label, least", [("document_quality_scores", "quality", 0.97), ("document_toxicity", "toxic", 0.95)])
def test_labels_of_unseen_documents(spark, tables, job, label, least):
    out = getattr(jobs, job)(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out").toPandas()
    assert (out.predicted == out[label]).mean() > least and out.score.between(0, 1).all()


def test_longest_matches_by_hand():
    # "abab" is one phrase of the first text and four of the second.
    parser = CrossParser({"x": "ababab", "y": "acbc"})
    letters, bits = parser.bits_per_character(["abab", "", "12"])
    assert letters.tolist() == [4, 0, 0] and bits[0, 0] < bits[0, 1]


def test_odd_rows(spark, corpus, nothing):
    out = identify_language(corpus, corpus).toPandas()
    assert len(out) == corpus.count() and set(out.lang_pred) == {"en", "und"}
    assert identify_language(nothing, nothing).count() == 0
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(20)] + [(3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        for known in (labels, labels.limit(0)):
            got = score(corpus, corpus, known).toPandas()
            assert len(got) == corpus.count() and got.score.between(0, 1).all()
