"""The ranking learns from every labelled document."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.llm.quality_ranking import GOOD_SCORE, learn_quality, score_quality


def test_all_labelled_documents_count(spark):
    # made-up texts: a tenth are bad, and so must be the share below the cut
    n = 30_000
    ids = spark.range(n).withColumnRenamed("id", "doc_id")
    bad = F.col("doc_id") % 10 == 0
    size = (F.xxhash64("doc_id") % 20 + 40).cast("int")
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.when(bad, "#$%").otherwise("w"), i.cast("string"))))
    documents = ids.withColumn("text", text)
    model = learn_quality(documents, ids.withColumn("quality", F.when(bad, 0).otherwise(1)), F.lit(True))
    wrong = score_quality(documents, model).where((F.col("quality_score") < GOOD_SCORE) != bad)
    assert wrong.count() == 0
    lengths = [r[0] for r in documents.select(F.log1p(size.cast("double"))).collect()]
    assert abs(model.centre[0] - sum(lengths) / n) < 1e-9
