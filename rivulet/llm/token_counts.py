"""Token counts of whole documents, by heap-driven byte-pair merging.

The count of a text is its number of initial symbols minus the merges done;
no token identifiers are produced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.subwords import SPACE, PieceModel, SegmentCache
from rivulet.session import ship_package

CONTEXT_TOKENS = 4096


def count_tokens(df: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``df``.

    ``model_path`` is a SentencePiece file of the merge type that the calling
    process can read; its pieces (a fixed vocabulary) go to the tasks.  No
    begin, end or other special tokens are counted, and their strings inside
    a text are ordinary text.  A null text counts as empty: no bytes, no
    tokens.  Repeated rows each keep their row; other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(PieceModel(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        segments = re.compile(model.segment_pattern).findall
        counts = model.keep("counts", lambda: SegmentCache(model.count, 1_000_000))
        for batch in batches:
            ids, texts = batch.columns
            n_tokens = [
                sum(map(counts.__getitem__, segments(" " + value.replace(SPACE, " ")))) if value else 0
                for value in texts.to_pylist()
            ]
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, n_bytes, pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    source = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context window of
    4,096 tokens.  The model defaults to ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_path)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
