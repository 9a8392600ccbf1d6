"""Held-out accuracy of the language on the given labels, and odd rows."""

from rowsmith.llm import queries
from rowsmith.llm.language import add_language, fit


def test_held_out_documents_get_their_language(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    own = queries.document_languages(spark, tables_dir).join(docs, "doc_id").toPandas()
    assert len(own) == docs.count()
    assert (own.lang_pred == own.lang)[own.held_out].mean() > 0.97
    assert own.score.between(0, 1).all()


def test_odd_rows_are_undetermined_or_learned_values(rows):
    docs = rows([("the and of it", "en", 1), ("der und die das", "de", 1), ("le la les des", "fr", 1),
                 (None, "en", 1), ("12 !?", "en", 1), ("é", None, 1), ("word " * 30_000, None, 1)],
                "text string, lang string, score int")
    found = [r.language.lang for r in add_language(docs, fit(docs)).collect()]
    assert found[:5] == ["en", "de", "fr", "und", "und"] and set(found[5:]) <= {"en", "de", "fr"}
    nothing = fit(docs.limit(0))
    assert {r.language.lang for r in add_language(docs, nothing).collect()} == {"und"}


def test_copied_texts_are_learned_once_each(rows):
    texts = [("the and of it", "en"), ("der und die das", "de"), ("le la les des", "fr"),
             ("el los las una", "es")]
    docs = rows(texts * 50, "text string, lang string")
    found = add_language(rows(texts, "text string, lang string"), fit(docs, per_language=1))
    assert [r.language.lang for r in found.collect()] == ["en", "de", "fr", "es"]
