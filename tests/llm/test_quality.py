"""Held-out accuracy of the quality score on the given labels, and odd rows."""

import numpy as np

from rowsmith.llm import queries
from rowsmith.llm.quality import add_score, add_statistics, fit, statistics


def test_held_out_documents_are_scored_well(spark, tables_dir):
    scored = queries.quality_scores(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    own = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert len(own) > 50 and (own.predicted == own.quality).mean() > 0.93
    assert scored.count() == spark.read.parquet(f"{tables_dir}/documents.parquet").count()


def test_odd_rows_get_a_score(rows):
    texts = [(None, 1, 5), ("", 0, 5), ("x" * 100_000, 1, 5), ("same same", 0, 5), ("a b", None, 5)]
    docs = add_statistics(rows(texts, "text string, label int, score int"))
    for learned in (docs, docs.limit(0), docs.where("label = 1")):
        scores = [r.score for r in add_score(docs, fit(learned)).collect()]
        assert np.isfinite(scores).all() and min(scores) >= 0 and max(scores) <= 1


def test_repeated_junk_counts_wherever_it_stands():
    # Made-up text: 200 different words, and 800 words of junk.
    clean, junk = " ".join(f"word{i}" for i in range(200)), " ".join(["buy", "now"] * 400)
    late, early = statistics(f"{clean} {junk}"), statistics(f"{junk} {clean}")
    assert np.allclose(late, early)
    assert late[-1] < statistics(clean)[-1] - 1
