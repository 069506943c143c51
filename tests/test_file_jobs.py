"""Tests for the on-disk output of file and catalog jobs. All input lines, including malformed ones, are synthetic."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayreel.plans.ingest.loading import compact_photos
from stayreel.plans.travel import catalog_jobs, exports
from stayreel.plans.travel.file_jobs import write_country_visits_per_folder
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import find_visits
from stayreel.session import temporary_settings
from stayreel.sources import files
from stayreel.sources.catalog import NULL_MARKER, Database, create_unique_database
from stayreel.sources.dataset import load_table, load_photos_and_places, register_table
from stayreel.sources.formats import parse_photos
from stayreel.sources.sinks import write_table
from stayreel.sources.text_files import read_lines
from tests.support import as_tuples, assert_rows_equal, collect_sorted_rows, run, write


def make_photo_line(owner: str, day: int, place_id: str, year: int = 2020) -> str:
    return f"1\t{owner}\ttag\t{year}-01-{day:02} 00:00:00\t{place_id}\t16"


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def read_json_records(output_dir: Path) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(output_dir)]


def read_rows_by_file(output_dir: Path) -> list[list[tuple]]:
    return [
        as_tuples(pq.read_table(part_file))
        for part_file in sorted(output_dir.glob("part-*"))
    ]


@pytest.fixture
def places(spark, tmp_path):
    lines = (
        "p\t1\t0\t0\tLima, Peru\t7\t/Peru/Lima",
        "c\t2\t0\t0\tChile\t12\t/Chile+Proper",
        "broken",
    )
    return write(tmp_path / "places.txt", *lines)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_duplicate_input_paths_are_read_once_per_occurrence(spark, tmp_path):
    first_path = write(tmp_path / "in" / "a b.txt", "a", "")
    _ = write(tmp_path / "in" / "b.txt", "b")
    lines_df = read_lines(
        spark,
        [first_path, str(tmp_path / "in"), first_path, str(tmp_path / "in" / "b*")],
    )
    assert_rows_equal(lines_df.groupBy("line").count(), [("", 3), ("a", 3), ("b", 2)])


def test_country_visits_writes_one_record_per_owner_and_overwrites_output(
    places, tmp_path, out
):
    early_photos_path = write(
        tmp_path / "early.txt",
        make_photo_line("ann", 1, "p"),
        make_photo_line("bo", 1, "c"),
        "cut\tshort",
    )
    write(
        tmp_path / "later" / "0.txt",
        make_photo_line("ann", 5, "c"),
        make_photo_line("ann", 7, "p"),
        make_photo_line("ann", 99, "c"),
    )
    run(
        "country-visits",
        "--photos",
        early_photos_path,
        tmp_path / "later",
        "--places",
        places,
        "--output",
        out,
    )
    stats = {
        record["owner"]: [tuple(entry.values()) for entry in record["countries"]]
        for record in read_json_records(out)
    }
    assert stats == {
        "ann": [("Peru", 2, 4, 0, 2, 4), ("Chile", 1, 2, 2, 2, 2)],
        "bo": [("Chile", 1, 0, 0, 0, 0)],
    }

    raw_name_args = "--country-from", "raw-name"
    run(
        "country-visits",
        "--photos",
        tmp_path / "later",
        "--places",
        places,
        "--output",
        out,
        *raw_name_args,
    )
    assert [
        [entry["country"] for entry in record["countries"]]
        for record in read_json_records(out)
    ] == [["Chile", " Peru"]]


def test_rerunning_one_folder_overwrites_only_its_partition(
    spark, places, tmp_path, out
):
    input_dirs = [str(tmp_path / name) for name in ("jan+feb", "mar 1")]
    for input_dir in input_dirs:
        write(Path(input_dir, "photos.txt"), make_photo_line("ann", 1, "p"))
    write_country_visits_per_folder(spark, input_dirs, places, str(out))
    original_files = sorted((out / "folder=jan+feb").iterdir())

    for lines, owners in (([make_photo_line("bo", 1, "p")], ["bo"]), (["broken"], [])):
        write(Path(input_dirs[1], "photos.txt"), *lines)
        written_df = write_country_visits_per_folder(
            spark, input_dirs[1:], places, str(out)
        )
        assert_rows_equal(
            written_df.select("folder", "owner"), [("mar 1", owner) for owner in owners]
        )
        assert [
            record["owner"] for record in read_json_records(out / "folder=mar 1")
        ] == owners
        assert sorted((out / "folder=jan+feb").iterdir()) == original_files

    with pytest.raises(ValueError, match="different names"):
        write_country_visits_per_folder(spark, ["a/jan", "b/jan"], places, str(out))


def test_timelines_writes_six_stages_and_overwrites_them(places, tmp_path, out):
    lines = (
        make_photo_line("bo", 2, "p"),
        make_photo_line("ann", 99, "c"),
        make_photo_line("ann", 1, "p"),
        make_photo_line("ann", 3, "nowhere"),
        "broken",
    )
    for _ in range(2):
        run(
            "timelines",
            "--photos",
            write(tmp_path / "photos.txt", *lines),
            "--places",
            places,
            "--output",
            out,
        )
    stages = {
        stage.name: sum(read_rows_by_file(stage), [])
        for stage in out.iterdir()
        if stage.name != "photo_lines"
    }
    first_date, second_date, invalid_date = (
        f"2020-01-{day} 00:00:00" for day in ("01", "02", "99")
    )
    assert read_output_lines(out / "photo_lines") == list(lines)
    assert stages["place_lookup"] == [("p", "Peru"), ("c", "Chile")]
    assert len(stages["photos"]) == 4
    assert stages["photos_by_date"] == [
        (first_date, "ann", "Peru"),
        (second_date, "bo", "Peru"),
        (invalid_date, "ann", "Chile"),
    ]
    assert stages["photos_by_owner"] == [
        ("ann", first_date, "Peru"),
        ("ann", invalid_date, "Chile"),
        ("bo", second_date, "Peru"),
    ]
    assert stages["timelines"] == [
        ("ann", 1, first_date, "Peru"),
        ("ann", 2, invalid_date, "Chile"),
        ("bo", 1, second_date, "Peru"),
    ]


def test_non_output_directory_is_never_overwritten(spark, places, tmp_path):
    existing_file = Path(
        write(tmp_path / "my photos" / "0.txt", make_photo_line("ann", 1, "p"))
    )
    with pytest.raises(FileExistsError):
        run(
            "load",
            "--kind",
            "places",
            "--input",
            places,
            "--output",
            existing_file.parent,
        )
    with pytest.raises(FileExistsError):
        empty_places_df = spark.createDataFrame([], "place_id string, place_url string")
        catalog_jobs.publish_place_lookup(
            create_unique_database(spark, "lookup"),
            empty_places_df,
            location=str(existing_file.parent),
        )
    assert list(existing_file.parent.iterdir()) == [existing_file]


def test_hidden_files_block_overwrite_unless_left_by_interrupted_write(
    spark, places, tmp_path, out
):
    hidden_file = Path(write(tmp_path / "project" / ".history", "precious"))
    with pytest.raises(FileExistsError):
        run(
            "load",
            "--kind",
            "places",
            "--input",
            places,
            "--output",
            hidden_file.parent,
        )
    assert hidden_file.exists()

    write(out / "_temporary" / "0" / "part-0", "half")
    run("load", "--kind", "places", "--input", places, "--output", out)
    assert len(sum(read_rows_by_file(out), [])) == 2


def test_quarantine_stores_raw_lines_with_rejection_reason(
    spark, places, tmp_path, out
):
    photos_path = write(tmp_path / "photos.txt", make_photo_line("ann", 1, "p"))
    movies_path = write(tmp_path / "movies.csv", "1,Hit,Drama")
    ratings_path = write(
        tmp_path / "ratings.csv", "9,1,5,0", " 9,1,good,0", " 9,1,good,0"
    )
    run(
        "quarantine",
        "--photos",
        photos_path,
        "--places",
        places,
        "--movies",
        movies_path,
        "--ratings",
        ratings_path,
        "--output",
        out,
    )
    expected = [
        ("place_lines", "broken", "field_count", 1, 1),
        ("rating_lines", " 9,1,good,0", "bad_rating", 4, 2),
    ]
    assert sorted(sum(read_rows_by_file(out), [])) == expected


def test_extract_photos_writes_unquoted_text(spark, tmp_path, out):
    run(
        "extract-photos",
        "--photos",
        write(tmp_path / "photos.txt", '1\t"ann\t\t\tp\t', "broken"),
        "--output",
        out,
    )
    assert read_output_lines(out) == ['"ann, , p']


def test_movie_jobs_write_one_file_and_optionally_parse_quoted_titles(
    spark, tmp_path, out
):
    movies_path = write(
        tmp_path / "movies.csv",
        "1,Hit,Drama",
        "2,Flop,Drama",
        '3,"Good, The",Drama',
        "4,Unrated,Drama",
    )
    ratings_path = write(
        tmp_path / "ratings.csv", *["9,1,5,0"] * 3, "9,2,1,0", "9,2,good,0", "9,3,1.5,0"
    )
    common_args = "--movies", movies_path, "--ratings", ratings_path, "--output", out

    run("genre-means", *common_args)
    assert read_json_records(out) == [{"genre": "Drama", "avg_rating": 4.0}]
    run("genre-means", *common_args, "--quoted-titles")
    assert read_json_records(out) == [{"genre": "Drama", "avg_rating": 3.5}]
    run("top-movies", *common_args, "--top", 1)
    assert read_json_records(out) == [
        {"genre": "Drama", "rank": 1, "title": "Hit", "n": 3}
    ]
    run("top-movies", *common_args, "--nested", "--quoted-titles")
    (drama_record,) = read_json_records(out)
    assert [tuple(movie.values()) for movie in drama_record["top_movies"]] == [
        ("Hit", 3),
        ("Flop", 2),
        ("Good, The", 1),
    ]
    assert len(list(out.glob("part-*"))) == 1


def test_header_option_skips_headers_regardless_of_file_splits(spark, tmp_path, out):
    movies_path = write(tmp_path / "movies.csv", "movieId,title,genres", "1,Hit,Drama")
    for name in ("a.csv", "b.csv"):
        write(
            tmp_path / "ratings" / name,
            "userId,movieId,rating,timestamp",
            *["9,1,5,0"] * 20,
        )
    common_args = (
        "--movies",
        movies_path,
        "--ratings",
        tmp_path / "ratings",
        "--output",
        out,
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        run("top-movies", *common_args, "--header")
    assert read_json_records(out) == [
        {"genre": "Drama", "rank": 1, "title": "Hit", "n": 40}
    ]
    run("top-movies", *common_args)
    assert [record["genre"] for record in read_json_records(out)] == ["Drama", "genres"]


def test_exports_are_globally_sorted_across_part_files(spark, sample, out):
    located_df = located_photos(*load_photos_and_places(spark, sample))
    exports.export_by_date(located_df, str(out / "by_date"))
    exports.export_by_owner(located_df, str(out / "by_owner"))
    for rows_by_file in (
        read_rows_by_file(out / "by_date"),
        read_rows_by_file(out / "by_owner" / "photos"),
    ):
        rows = sum(rows_by_file, [])
        assert rows == sorted(rows)
        assert max(map(len, rows_by_file)) < len(rows) / 4


def test_compaction_scales_file_count_with_data_size_and_overwrites_table(
    spark, tmp_path, out
):
    for file_index in range(24):
        lines = [make_photo_line(f"o{n}", 1, "p") for n in range(20 * file_index)]
        write(tmp_path / "many" / str(file_index % 3) / f"{file_index}.txt", *lines)
    compact_photos(spark, str(tmp_path / "many"), str(out))
    assert len(list(out.glob("taken_year=2020/part-*"))) == 1

    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        compact_photos(spark, str(tmp_path / "many"), str(out))
    assert len(list(out.glob("taken_year=2020/part-*"))) > 1

    write(
        tmp_path / "few" / "0.txt",
        make_photo_line("ann", 1, "p", year=2019),
        make_photo_line("ann", 99, "p"),
    )
    run("compact-photos", "--photos", tmp_path / "few", "--output", out)
    assert sorted(partition_dir.name for partition_dir in out.glob("taken_year=*")) == [
        "taken_year=0",
        "taken_year=2019",
    ]


def test_lookup_table_round_trips_as_sorted_text(spark, out):
    countries = [
        None,
        "",
        " ",
        "\\N",
        '"',
        'a"b\\',
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "Peru",
    ]
    rows = [(f"id{n:02}", country) for n, country in enumerate(countries)]
    url_rows = [
        (place_id, None if country is None else f"/{country}/x")
        for place_id, country in reversed(rows)
    ]
    places_df = spark.createDataFrame(url_rows, ["place_id", "place_url"])
    database = create_unique_database(spark, "lookup")
    for _ in range(2):
        assert_rows_equal(
            catalog_jobs.publish_place_lookup(database, places_df, location=str(out)),
            rows,
        )
    lines = [line for line in read_output_lines(out) if line.startswith("id")]
    assert lines == sorted(lines) and lines[-1] == "id10\tPeru"


def test_catalog_jobs_are_idempotent_and_preserve_source_files(
    spark, awkward, tmp_path, out, capsys
):
    photos_path = write(
        tmp_path / "it's" / "0.txt",
        make_photo_line("ann", 1, "A1"),
        make_photo_line("ann", 20, "b1") + "\textra",
        "broken",
    )
    source_database = create_unique_database(spark, "source")
    common_args = (
        "--database",
        "travel",
        "--location",
        out,
        "--place-table",
        register_table(source_database, awkward, "places"),
    )
    for _ in range(2):
        run("visit-report", *common_args, "--photos", tmp_path / "it's")
        run(
            "first-visits",
            *common_args,
            "--photo-table",
            register_table(source_database, awkward, "photos"),
        )
        assert_rows_equal(
            spark.table("travel.results"),
            [("ann Aland(1,19.0,19.0,19.0,19.0), Big Isle(1,0.0,0.0,0.0,0.0)",)],
        )
        durations_df = spark.sql("SELECT country, seconds FROM travel.visit_durations")
        assert_rows_equal(durations_df, [("Aland", 1_641_600), ("Big Isle", 0)])
        assert "NULL" in capsys.readouterr().out

    Database(spark, "travel", str(out)).drop(tables=["photo_files"])
    assert Path(photos_path).exists()


def test_queries_run_from_the_command_line(spark, awkward, out, capsys):
    run("list")
    assert "place_lookup_table" in capsys.readouterr().out
    run("query", "place_lookup_table", "--data", awkward, "--output", out)
    assert len(sum(read_rows_by_file(out), [])) == len(
        collect_sorted_rows(load_table(spark, awkward, "places"))
    )


def test_interruption_before_marker_is_restored_does_not_block_rerun(
    spark, out, monkeypatch
):
    original_move = files.move
    write_table(spark.range(1), str(out))
    with monkeypatch.context() as patch:
        patch.setattr(
            files,
            "move",
            lambda _, source, target: target.startswith(f"{out}/")
            or original_move(spark, source, target),
        )
        write_table(spark.range(2), str(out))
    assert not list(out.glob("*OUTPUT"))
    assert write_table(spark.range(3), str(out)).count() == 3
    assert list(out.parent.iterdir()) == [out]


def test_lookup_table_preserves_ids_and_rejects_null_marker(spark):
    def publish(place_id: str):
        places_df = spark.createDataFrame(
            [(place_id, None)], "place_id string, place_url string"
        )
        return catalog_jobs.publish_place_lookup(
            create_unique_database(spark, "lookup"), places_df
        )

    assert_rows_equal(publish("<null/>"), [("<null/>", None)])
    with pytest.raises(ValueError, match="as null"):
        publish(NULL_MARKER)


def test_views_count_duplicate_places_and_match_dataframe_operators(spark, tmp_path):
    rng = random.Random(1)
    # Owners range from one photo across many time buckets to many photos per bucket, including tied timestamps.
    lines = [
        f"1\t{photo_count}\t\t2020-1-{rng.randint(1, 3)} {rng.randrange(24)}:{rng.choice((0, 59))}:0\t{place_id}\t1"
        for photo_count in range(1, 200, 7)
        for place_id in rng.choices("aaabc", k=photo_count)
    ]
    input_dir = str(Path(write(tmp_path / "in" / "0.txt", *lines)).parent)
    database = create_unique_database(spark, "report")
    places_df = spark.createDataFrame(
        [(name, f"/{name}") for name in "aabc"], "place_id string, place_url string"
    )
    catalog_jobs.publish_visit_report(database, input_dir, places_df)

    located_df = located_photos(
        parse_photos(read_lines(spark, input_dir)), places_df, source="url"
    )
    for name, expected_df in (
        ("located_photos", located_df),
        ("visit_durations", find_visits(located_df)),
    ):
        view_df = spark.table(database.full_name(name))
        assert_rows_equal(
            view_df, collect_sorted_rows(expected_df.select(*view_df.columns))
        )
    entries_df = (
        spark.table(database.full_name("located_photos"))
        .select("country", "entries")
        .distinct()
    )
    assert_rows_equal(entries_df, [("a", 2), ("b", 1), ("c", 1)])


def test_timeline_stages_are_written_as_text_and_overwritten(places, tmp_path, out):
    lines = (
        make_photo_line("bo", 2, "p"),
        make_photo_line("ann", 9, "c"),
        make_photo_line("ann", 1, "p"),
        "",
        "broken",
    )
    for input_lines in (lines[:1], lines):
        photos_path = write(tmp_path / "photos.txt", *input_lines)
        run(
            "timelines-as-text",
            "--photos",
            photos_path,
            "--places",
            places,
            "--output",
            out,
        )
    assert read_output_lines(out / "raw") == list(lines)
    assert read_output_lines(out / "lookup") == ["p\tPeru", "c\tChile"]
    assert [line.split("\t")[1] for line in read_output_lines(out / "by_date")] == [
        "ann",
        "bo",
        "ann",
    ]
    expected_timelines = [
        ("ann", 1, "Peru", 1),
        ("ann", 9, "Chile", 2),
        ("bo", 2, "Peru", 1),
    ]
    assert read_output_lines(out / "timelines") == [
        "{}\t2020-01-0{} 00:00:00\t{}\t{}".format(*row) for row in expected_timelines
    ]


def test_scripted_visits_uses_script_durations_and_propagates_failure(
    places, tmp_path, out
):
    photos_path = write(
        tmp_path / "in.txt",
        make_photo_line("ann", 1, "p"),
        make_photo_line("ann", 2, "p") + "\textra",
        make_photo_line("ann", 3, "c"),
    )
    command = (
        "scripted-visits",
        "--photos",
        photos_path,
        "--places",
        places,
        "--output",
        out,
        "--script",
    )
    fixed_duration_script = (
        "import sys",
        r"for line in sys.stdin: print(*line.split('\t')[:2], 0.25, sep='\t')",
    )
    for _ in range(2):
        run(*command, write(tmp_path / "rule.py", *fixed_duration_script))
    with pytest.raises(Exception, match="status 3"):
        run(
            *command, write(tmp_path / "rule.py", *fixed_duration_script, "sys.exit(3)")
        )
    assert read_output_lines(out) == [
        "ann Chile Proper(1,0.3,0.3,0.3,0.3), Peru(2,0.3,0.3,0.3,0.5)"
    ]
