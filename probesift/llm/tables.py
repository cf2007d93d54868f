"""Reading the corpus tables, and small helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.settings import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any spelling."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the key as text falls into one of ``folds`` folds; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> list:
    """Up to ``most[y]`` labelled texts of each class y, drawn by a hash of doc_id, as (doc_id, text, label).

    The bound keeps what the model learns from independent of the corpus size.
    Rows with a null label or doc_id are left out.
    """
    usable = labels.where("doc_id is not null").select("doc_id", F.col(label).cast("int").alias("label"))
    draws = [usable.where(F.col("label") == y).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for y, n in most.items()]
    chosen = draws[0]
    for draw in draws[1:]:
        chosen = chosen.union(draw)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").orderBy("doc_id", "text").collect()
