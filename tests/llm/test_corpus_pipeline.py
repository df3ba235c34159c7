"""Each stage of the corpus pipeline on odd rows made here, and the chain as a whole."""

import os
import random

import pytest

import corpus_pipeline
from starmart.llm.storage import stored, temporary_tables
from starmart.session import shared_dir

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, n_lines string, n_dropped string, others string, "
          "row string, first string, component_id string, item_id string")
ENGLISH = "the house and garden of old friends were quiet while rain fell on green hills beyond their narrow river".split()
FRENCH = "la maison et le jardin des vieux amis restaient calmes pendant que pluie tombait sur les collines vertes".split()


def prose(seed, n, words=ENGLISH):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(n))


FOOTER = "All rights reserved by the authors"
ITEM = prose(900, 30)
#: Texts made up for the tests, by id.
TEXTS = {i: prose(i, 60, FRENCH if i % 3 == 0 else ENGLISH) + f"\n{FOOTER}" for i in range(30)} | {
    30: None, 31: "", 32: " \n\t\n", 33: f"{FOOTER}\n \n--", 34: prose(5, 60) + f"\n{FOOTER}",
    35: prose(35, 40) + " " + ITEM.upper() + " " + prose(36, 40), 36: "12 34 !! --", 37: prose(37, 4000)}


def row(i, text):
    return i, text, "fr" if i is not None and i < 30 and i % 3 == 0 else "en", "s", len(text or ""), *"abcdefg"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables: the texts, with one row repeated and one without an id, and a benchmark of one item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [row(i, t) for i, t in TEXTS.items()] + [row(4, TEXTS[4]), row(None, prose(50, 30))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept(stage, spark, docs, folder):
    """What a stage leaves, by id; all columns but the text and its length must be as they were."""
    out = stage(spark, docs, folder)
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = out.collect()
    assert all(tuple(r)[5:] == tuple("abcdefg") for r in rows)
    return sorted((r.doc_id for r in rows if r.doc_id is not None)), {r.doc_id: r for r in rows}


def test_texts_without_a_language_go(spark, docs, folder):
    ids, rows = kept(corpus_pipeline.keep_known_languages, spark, docs, folder)
    assert set(TEXTS) - set(ids) == {30, 31, 32, 36}
    assert ids.count(4) == 2 and None in rows


def test_shared_lines_go_and_so_do_texts_without_others(spark, docs, folder):
    ids, rows = kept(corpus_pipeline.drop_shared_lines, spark, docs, folder)
    assert set(TEXTS) - set(ids) == {33}
    assert rows[0].text == TEXTS[0] and rows[30].text is None and rows[32].text == TEXTS[32]
    assert all(rows[i].text == TEXTS[i].split("\n")[0] and rows[i].n_chars == len(rows[i].text) for i in range(1, 30))


def test_one_of_each_group_of_near_duplicates_stays(spark, docs, folder):
    ids, rows = kept(corpus_pipeline.keep_one_of_near_duplicates, spark, docs, folder)
    assert set(TEXTS) - set(ids) == {31, 32, 34}  # texts without words are alike, and 34 repeats 5
    assert ids.count(4) == 1 and None in rows


def test_texts_with_a_benchmark_item_go(spark, docs, folder):
    ids, rows = kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, folder)
    assert set(TEXTS) - set(ids) == {35}
    assert ids.count(4) == 2 and None in rows


def test_stages_take_an_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_chain_leaves_one_table(spark, folder):
    def tables():
        path = f"{shared_dir(spark)}/starmart"
        return set(os.listdir(path)) if os.path.isdir(path) else set()
    before = tables()
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.collect()} == set(TEXTS) - {30, 31, 32, 33, 34, 35, 36} | {None}
    assert len(tables() - before) == 1


def test_temporary_tables_go_when_a_step_fails(spark):
    paths = []
    with pytest.raises(KeyError), temporary_tables(spark):
        paths += stored(spark.range(3), "kept").inputFiles()
        raise KeyError
    assert paths and not any(os.path.exists(p.removeprefix("file://")) for p in paths)
