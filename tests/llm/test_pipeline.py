"""Stages of the corpus pipeline on documents whose ids repeat or are missing; all texts are made up for these tests."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import corpus_pipeline
from factorlake.sources.store import shared_root

COLUMNS = "doc_id long, text string, source string"


def text(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(50))


def test_one_row_of_each_family_stays(spark):
    rows = [(7, text("a"), "s")] * 5 + [(None, text("a"), "s"), (3, text("b"), "s"), (None, text("c"), "s"), (None, text("c"), "s"), (8, "", "s"), (8, "", "s"), (9, "", "s"), (7, text("d"), "s")]
    kept = corpus_pipeline.keep_one_of_each_family(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert Counter(map(tuple, kept)) == Counter({(7, text("a"), "s"), (3, text("b"), "s"), (None, text("c"), "s"), (8, "", "s"), (9, "", "s"), (7, text("d"), "s")})


def test_repeated_and_missing_ids_meet_their_own_copies(spark):
    rows = [(1, text("a"), "s")] * 40 + [(None, text("b"), "s")] * 20
    mixed = corpus_pipeline.mix_to_targets(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert len(mixed) == 90 and {r["doc_id"] for r in mixed} == {1, None}


def test_columns_with_clashing_names_stay_as_they_are(spark):
    columns = "doc_id long, text string, source string, row string, copies long, component string, own string, n_shingles long"
    rows = [(i, text(f"t{i % 3}-"), "s", f"row {i}", i, "c", "o", 5) for i in range(6)]
    docs = spark.createDataFrame(rows, columns)
    kept = corpus_pipeline.keep_one_of_each_family(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:3]
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) == set(rows) and mixed.count() == 9


def test_all_stages_run_on_a_folder(spark, data_root):
    def scratch_folders() -> set[Path]:
        return set(Path(shared_root(spark).removeprefix("file:")).glob("scratch-*"))

    before = scratch_folders()
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert scratch_folders() == before
    slots = sorted(r["slot"] for r in found.select("slot").collect())
    assert slots == list(range(len(slots))) and slots
    assert found.where("octet_length(tokens) <> 2 * 2048").count() == 0


def test_stages_leave_only_what_their_result_reads(spark):
    def left() -> set[str]:
        return {path.name for path in Path(shared_root(spark).removeprefix("file:")).iterdir()}

    docs, before = spark.createDataFrame([(i, text(f"t{i % 3}-"), "s") for i in range(6)], COLUMNS), left()
    corpus_pipeline.keep_one_of_each_family(spark, docs, "").collect()
    assert sorted(name.rsplit("-", 1)[0] for name in left() - before) == ["first-rows", "numbered"]
    before = left()
    corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert sorted(name.rsplit("-", 1)[0] for name in left() - before) == ["copies", "numbered"]


def test_documents_in_files_are_not_copied(spark, tmp_path):
    def left() -> set[str]:
        return {path.name for path in Path(shared_root(spark).removeprefix("file:")).iterdir()}

    rows = [(7, text("a"), "s")] * 5 + [(None, text("a"), "s"), (3, text("b"), "t"), (None, text("c"), "t"), (None, text("c"), "t"), (8, "", "s"), (8, "", "s"), (9, None, None)]
    columns = f"{COLUMNS}, file string, first long, _metadata string"
    spark.createDataFrame([(*r, "f", 1, "m") for r in rows], columns).repartition(4).write.parquet(f"{tmp_path}/docs")
    docs, before = spark.read.parquet(f"{tmp_path}/docs"), left()
    kept = corpus_pipeline.keep_one_of_each_family(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(tuple(r)[:3] for r in kept.collect()) == Counter([rows[0], rows[6], rows[7], rows[9], rows[11]])
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    in_memory = corpus_pipeline.mix_to_targets(spark, spark.createDataFrame(docs.collect(), docs.schema), "")
    found = left() - before
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, in_memory.collect()))
    assert sorted(name.rsplit("-", 1)[0] for name in found) == ["copies", "copies", "first-rows", "numbered"]
    twice = spark.read.parquet(f"{tmp_path}/docs", f"{tmp_path}/docs")
    assert twice.count() == 2 * len(rows) and corpus_pipeline.keep_one_of_each_family(spark, twice, "").count() == 5


def test_no_documents(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert corpus_pipeline.keep_one_of_each_family(spark, nothing, "").count() == 0
    assert corpus_pipeline.mix_to_targets(spark, nothing, "").count() == 0
    assert corpus_pipeline.tokens_in_training_order(spark, nothing, "").count() == 0
