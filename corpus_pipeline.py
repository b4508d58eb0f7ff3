"""Preparation of a training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept and returns documents
again, except the last, which returns the corpus as token sequences in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm import contamination, mixing, near_duplicates, quality, token_shards
from factorlake.llm.tables import parquet_files, read_table, scratch, shared_path, stored, stored_alone, unused_name

FILE_ROW_BITS = 40


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, puts in the lowest grade."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, whether their ids repeat or are missing, and its column.

    Documents as read from Parquet files are numbered by file and row, which is the same in every read, so their
    texts are not copied. Others are written once with their numbers.
    """
    row, file, first = (unused_name(docs, name) for name in ("row", "file", "first"))
    names = parquet_files(docs)
    if names is None:
        return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered", "zstd"), row
    place = docs.metadataColumn("_metadata")
    files = docs.sparkSession.createDataFrame([(name, n << FILE_ROW_BITS) for n, name in enumerate(names)], f"{file} string, {first} long")
    placed = docs.select("*", place["file_path"].alias(file), place["row_index"].alias(row))
    return placed.join(F.broadcast(files), file).withColumn(row, F.col(first) + F.col(row)).drop(file, first), row


def keep_one_of_each_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate family, the one with the smallest id; a missing id comes last.

    Rows that repeat an id and a text are one family. Texts without words are alike only under one id.
    """
    rows, row = numbered(docs)
    with stored_alone(spark, "first-rows") as keep:
        families = near_duplicates.near_duplicates(rows, doc_id=row).select(F.col(row).alias("member"), "n_shingles", "component")
        wordless = F.col("n_shingles") == 0
        named = rows.select(F.col(row).alias("own"), "doc_id").join(families, F.col("own") == F.col("member"))
        family = [F.when(~wordless | F.col("doc_id").isNull(), F.col("component")).alias("family"), F.when(wordless, F.col("doc_id")).alias("wordless_id")]
        first = named.groupBy(*family).agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "own"))["own"].alias(row))
        kept = keep(first.select(row))
    return rows.join(kept.hint("merge"), row, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target size; every row has its own number of copies."""
    rows, row = numbered(docs)
    # Unlike row numbers, the ids that decide the draw are the same in every run.
    drawn = rows.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text", "source", F.col(row).alias("own"))
    with stored_alone(spark, "copies") as keep:
        copies = keep(mixing.mix_sources(drawn, keep=["own"]).where("copies > 0").select("own", "copies"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return rows.join(copies.select(F.col("own").alias(row), each).hint("merge"), row).select(docs.columns)


def tokens_in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents, put their token sequences into training order and write them as binary shards."""
    return token_shards.sharded(docs, token_shards.default_encoder())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_family),
    ("benchmark", drop_benchmark_texts),
    ("mix", mix_to_targets),
    ("tokens", tokens_in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written before the next begins.

    What a stage stored on its way is removed then, except the shards that the last one leaves.
    """
    docs = read_table(spark, sf_dir, "documents")
    *before, (_, last) = STAGES
    for name, stage in before:
        path = shared_path(spark, name)
        with scratch(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return last(spark, docs, sf_dir)
