"""Training of the language model on small made-up texts."""

from pyspark.sql import functions as F

from stackwise.llm.language_model import score_texts


def test_every_training_text_counts_in_the_model(spark):
    """Made-up texts of one word each: a text that the model left out would score far below its word's share."""
    docs = spark.createDataFrame([(i, f"word{i} " * 100) for i in range(40)], "doc_id long, text string")
    got = score_texts(docs, F.lit(True)).collect()
    assert len(got) == 40 and all(r["score"] > r["base_score"] - 10 for r in got)
