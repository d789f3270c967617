"""The stages from raw documents to piece ids, on a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline

SYLLABLES = {"en": "the of and ing to in er wi", "de": "der die und sch ein ich ge zu"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def prose(lang, seed, words=60):
        r = random.Random(seed)
        return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randint(1, 3))) for _ in range(words))

    shared = "This very line stands in many a document."
    item = prose("en", 900, 20)
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(["en", "de"] * 10)]
    rows += [(i + 100, f"{shared}\n{prose('en', i + 100)}", None) for i in range(4)]
    rows += [(200, rows[0][1], "en"), (201, rows[1][1] + " und", "de"), (202, f"{prose('en', 202)} {item} {prose('en', 203)}", "en")]
    rows += [(300, None, "en"), (301, "", "en"), (302, "123 456", "en"), (None, rows[2][1], "en"), (None, prose("de", 303), "de")]
    # One doc_id for a clean text and one with a benchmark item, and a row that comes twice.
    rows += [(304, prose("en", 304), "en"), (304, f"{item} {prose('en', 305)}", "en"), (5, rows[5][1], "de")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 0.5, ["x"]) for r in rows], "doc_id long, text string, lang string, n_chars long, score double, _lines array<string>")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder), spark, "stage")
        assert docs.columns == columns
        seen[name] = docs.collect()
    ids = {name: sorted(r.doc_id for r in rows if r.doc_id is not None) for name, rows in seen.items()}
    assert not {300, 301, 302} & set(ids["language ID"]) and len(seen["language ID"]) == 32
    assert {r.lang for r in seen["language ID"]} == {"en", "de"}
    lines = [r for r in seen["line dedup"] if 100 <= (r.doc_id or 0) < 104]
    assert [r.doc_id for r in lines if r.text.startswith("This very line")] == [103]
    assert all(r.n_chars == len(r.text) and r.score == 0.5 and r["_lines"] == ["x"] for r in seen["line dedup"])
    assert ids["near duplicates"] == [*range(20), *range(100, 104), 202, 304, 304]
    assert [r.doc_id for r in seen["near duplicates"]].count(None) == 1
    assert ids["decontamination"] == [*range(20), *range(100, 104), 304]
    tokens = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(tokens) == len(seen["decontamination"]) and all(r.restored and r.ids for r in tokens)


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
