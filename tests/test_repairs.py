"""Tests for gazetteer cleanup: canonicalizing country names and predicting missing countries."""

from pyspark.sql.functions import lit, pmod, xxhash64

from stayreel.plans.learning.countries import predict_missing_countries
from stayreel.plans.places.repairs import canonicalize_countries
from stayreel.plans.travel.locating import get_known_countries
from stayreel.sources.dataset import load_photos_and_places
from tests.support import assert_rows_equal, collect_sorted_rows


def test_country_is_parsed_from_name_and_canonicalized_from_urls(spark):
    # Synthetic (name, URL, expected country) cases with deliberately inconsistent spelling.
    cases = [
        ("Lima, Peru", "/Peru/Lima", "Peru"),
        ("Cusco, PERU ", "/Peru/Cusco", "Peru"),
        ("Tacna, Peru", "/Chile/Tacna", "Peru"),
        ("Seoul, Korea, South", "/Korea%2C+South/Seoul", "Korea, South"),
        (
            "Busan, Korea, Republic of",
            "/Korea%2C+Republic+of/Busan",
            "Korea, Republic of",
        ),
        (
            "Daegu, KOREA,REPUBLIC OF",
            "/Korea%2C+Republic+of/Daegu",
            "Korea, Republic of",
        ),
        (
            "Chisinau, Moldova, Republic of",
            "/Moldova%2C+Republic+of/Chisinau",
            "Moldova, Republic of",
        ),
        ("Balti, Moldova, Republic of", None, "Moldova, Republic of"),
        (None, "/C%C3%B4te", "Côte"),
        ("Atlantis", "/%zz", "Atlantis"),
        ("Nowhere, ", None, None),
    ]
    place_rows = [(str(i), name, url) for i, (name, url, _) in enumerate(cases)]
    places = spark.createDataFrame(
        2 * place_rows, "place_id string, place_name string, place_url string"
    )
    assert_rows_equal(
        canonicalize_countries(places),
        [(str(i), case[2]) for i, case in enumerate(cases) if case[2]],
    )


def test_predicts_countries_of_held_out_places(spark, sample):
    photos, places = load_photos_and_places(spark, sample)
    is_held_out = pmod(xxhash64("place_id"), lit(5)) == 0
    ground_truth = set(
        collect_sorted_rows(
            get_known_countries(places.filter(is_held_out)).drop("entries")
        )
    )
    predictions = predict_missing_countries(photos, places.filter(~is_held_out))
    confident_predictions = dict(
        collect_sorted_rows(
            predictions.filter("confident").select("place_id", "predicted_country")
        )
    )
    holdout_predictions = {
        (place_id, confident_predictions[place_id])
        for place_id, _ in ground_truth
        if place_id in confident_predictions
    }
    assert len(holdout_predictions) > len(ground_truth) / 25
    assert len(holdout_predictions & ground_truth) >= 0.85 * len(holdout_predictions)


def test_predicts_only_for_places_without_a_country(spark, awkward):
    predictions = predict_missing_countries(
        *load_photos_and_places(spark, awkward), min_score=0
    )
    assert_rows_equal(
        predictions.select("place_id"), [("bare",), ("gap",), ("unknown",), ("void",)]
    )


def test_every_unmatched_place_gets_a_prediction_regardless_of_confidence(spark):
    places = spark.createDataFrame(
        [("p", "Peru"), ("c", "Chile")], "place_id string, place_name string"
    )
    labeled_rows = [
        ("ann", "p", "llama sun"),
        ("bo", "p", "llama"),
        ("cy", "p", "llama"),
        ("ann", "c", "wine"),
    ]
    unlabeled_rows = [
        ("di", "sure", "llama"),
        ("di", "weak", "wine"),
        ("di", "strange", "zzz"),
        ("di", "untagged", None),
    ]
    photos = spark.createDataFrame(
        labeled_rows + unlabeled_rows, "owner string, place_id string, tags string"
    )
    expected_from_tags = [
        ("sure", "Peru", (3 / 4) ** 2, True),
        ("weak", "Chile", (1 / 2) ** 2, False),
    ]
    expected_fallbacks = [
        ("strange", "Peru", 0.0, False),
        ("untagged", "Peru", 0.0, False),
    ]
    assert_rows_equal(
        predict_missing_countries(photos, places),
        expected_from_tags + expected_fallbacks,
    )
