import re
from collections import Counter

from pyspark.sql.functions import expr

from stayreel.llm.language import (
    identify_language,
    filter_known_languages,
    train_language_profiles,
)
from stayreel.llm.queries import language_id
from stayreel.sources.dataset import load_table
from tests.llm.support import create_documents_df
from tests.support import assert_rows_equal, collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "The weather in the north is colder than they thought."),
    ("en", "There is nothing that these three things have in common!"),
    ("de", "Das Wetter im Norden ist kälter, als sie dachten."),
    ("de", "Ich weiß nicht, ob sich die Sache noch ändern lässt."),
    (None, "zzz zzz zzz"),
    ("fr", None),
]


def top_ngrams(text: str, limit: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[pos : pos + n]
        for word in words
        for n in (1, 2, 3)
        for pos in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


def test_scores_match_reference_out_of_place_distance(spark):
    profile_size, ngrams_per_text = 80, 30
    profiles = {
        lang: top_ngrams(
            " ".join(text for label, text in EXAMPLES if label == lang), profile_size
        )
        for lang in ("de", "en")
    }
    # The last text spans several chunks, and only its tail identifies the language.
    texts = [
        "the other thing",
        "NICHT SICHER",
        "q",
        "the north " * 11_000 + "ich nicht " * 30_000,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ngrams = top_ngrams(text, ngrams_per_text)
        distances = {
            lang: sum(
                abs(profile.index(ngram) - rank) if ngram in profile else profile_size
                for rank, ngram in enumerate(ngrams)
            )
            for lang, profile in profiles.items()
        }
        best_lang = min(distances, key=distances.get)
        expected.append(
            (doc_id, best_lang, 1 - distances[best_lang] / (profile_size * len(ngrams)))
        )

    trained_profiles = train_language_profiles(
        spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA), profile_size
    )
    assert_rows_equal(
        identify_language(
            create_documents_df(spark, enumerate(texts)),
            trained_profiles,
            ngrams_per_text,
        ).drop("text"),
        expected,
    )
    assert [row[1] for row in expected] == ["en", "de", "de", "de"]


def test_drops_texts_without_letters_or_in_unknown_script(spark):
    profiles = train_language_profiles(spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA))
    docs = create_documents_df(
        spark,
        enumerate([None, "", "12 + 3 = ½ ́", "Это совсем другой язык", "the thing"]),
    )
    undetermined = identify_language(docs, profiles).filter("lang_pred = 'und'")
    assert_rows_equal(
        undetermined.select("doc_id", "score"), [(0, 0.0), (1, 0.0), (2, 0.0)]
    )
    assert_rows_equal(filter_known_languages(docs, profiles), [(4, "the thing")])


def test_language_is_undetermined_without_training_examples(spark):
    profiles = train_language_profiles(
        spark.createDataFrame(EXAMPLES[4:], LABELLED_SCHEMA)
    )
    assert_rows_equal(
        identify_language(create_documents_df(spark, [(1, "words")]), profiles),
        [(1, "words", "und", 0.0)],
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    profiles = train_language_profiles(
        spark.createDataFrame(EXAMPLES[4:], LABELLED_SCHEMA)
    )
    docs = create_documents_df(spark, enumerate(["words", "язык", "12 + 3", "", None]))
    assert_rows_equal(
        filter_known_languages(docs, profiles), [(0, "words"), (1, "язык")]
    )


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs = load_table(spark, sample, "documents")
    predictions = language_id(spark, sample)
    held_out = predictions.filter("held_out").join(docs, "doc_id")
    assert held_out.filter("lang = lang_pred").count() >= 0.98 * held_out.count() > 200

    mislabelled_docs = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    mislabelled_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        language_id(spark, str(tmp_path)), collect_sorted_rows(predictions)
    )
