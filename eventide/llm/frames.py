"""Helpers shared by the operators: text batches, checkpoints, training samples."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow column of texts; NULL counts as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate rows, which all executors of a cluster share.

    It is the one that the session names in ``spark.checkpoint.dir``. A local session
    without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="eventide-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep its rows in the shared folder and cut its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but as a compressed table of which later steps read single columns."""
    path = f"{shared_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that added columns can't clash with their names."""
    return F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in df.columns))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    trainable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
) -> DataFrame:
    """Texts with their label (columns ``text`` and ``label``) for about ``max_rows`` labelled documents.

    ``trainable`` is a condition on the id column of ``labels``. Rows without a
    label are left out. The sampled ids and labels are broadcast: their number
    is bounded by ``max_rows``, whatever the size of the tables.
    """
    known = labels if trainable is None else labels.where(trainable)
    known = known.select(F.col(id_col).alias("id"), F.col(label).alias("label")).dropna()
    total = known.count()
    if total > max_rows:
        known = known.sample(fraction=max_rows / total, seed=seed)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(known), "id").select("text", "label")
