"""Small hand-built inputs for the rules that are easy to get wrong.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import housing as H
from quarry.plans import population as P
from quarry.plans import rentals as R
from quarry.plans import stories as N
from quarry.sources import schemas
from quarry.sources.files import read_csv, save_table, write_csv, write_keyed_text


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _places(spark, rows):
    return _df(spark, [(f"z{i}", c, None, p, s) for i, (s, c, p) in enumerate(rows)],
               schemas.PLACES)


def test_city_names_not_cities_are_counted(spark):
    places = _places(spark, [("A", "x", 100), ("A", " X ", 300), ("A", "Y", 200),
                             ("B", "X", 50), ("B", "  ", 7), ("B", None, 3)])
    assert P.city_count(places).first()[0] == 2
    rows = {r["state"]: r for r in P.state_average_city_population(places).collect()}
    assert rows["A"]["cities"] == ["X", "Y"] and rows["A"]["city_count"] == 2
    assert rows["A"]["avg_pop"] == 300.0
    assert rows["B"]["pop_total"] == 60 and rows["B"]["city_count"] == 1


def test_range_on_city_totals_versus_on_postal_codes(spark):
    places = _places(spark, [("MA", "X", 600), ("MA", "X", 700), ("MA", "Y", 1500),
                             ("MA", "Y", 5000), ("MA", "Z", 2000), ("CT", "W", 1500)])
    by_city = [tuple(r) for r in P.cities_in_population_range(places).collect()]
    by_zip = [tuple(r) for r in P.cities_from_zips_in_range(places).collect()]
    assert by_city == [("MA", "X", 1300), ("MA", "Z", 2000)]
    assert by_zip == [("MA", "Y", 1500), ("MA", "Z", 2000)]


def test_least_populated_state_ties_and_nulls(spark):
    places = _places(spark, [("WY", "A", 5), ("VT", "B", 5), ("NN", "C", None)])
    assert tuple(P.least_populated_state(places).first()) == ("VT", 5)


def _stories(spark, rows):
    base = dt.datetime(2010, 6, 1)
    out = []
    for i, (typ, url, score, ts, author) in enumerate(rows):
        out.append((i + 1, typ, author, ts or base, f"t{i}", url, None, score, None, None, base))
    return _df(spark, out, schemas.STORIES)


def test_best_url_threshold_skips_null_and_empty_urls(spark):
    day0 = dt.datetime(2010, 1, 1, 0, 0, 0)
    items = _stories(spark, [("story", "u", 10, None, "a"), ("story", None, 20, None, "a"),
                             ("story", "", 5, None, "a"), ("story", "v", 99, day0, "a")])
    rows = [tuple(r) for r in N.best_average_url(spark, items).collect()]
    assert rows == [(None, 20.0), ("u", 10.0)]


def test_author_must_post_on_both_sites(spark):
    items = _stories(spark, [
        ("story", "http://wirednews.example/1", 1, None, "both"),
        ("story", "http://dailytimes.example/2", 1, None, "both"),
        ("story", "http://wirednews.example/3", 1, None, "one"),
        ("story", "http://wirednews.example/4", 1, None, None),
        ("story", "http://dailytimes.example/5", 1, None, None)])
    assert [tuple(r) for r in N.author_domain_counts(items).collect()] == [("both", 1, 1)]


def test_latest_crawl_wins_and_repeats_collapse(spark):
    early, late = dt.datetime(2011, 1, 1), dt.datetime(2011, 2, 1)
    rows = [(1, "story", "a", early, "t", "u", None, 5, None, None, early),
            (1, "story", "a", early, "t", "u", None, 9, None, None, late),
            (1, "story", "a", early, "t", "u", None, 9, None, None, late),
            (2, "comment", "b", early, None, None, "x", None, 1, None, early)]
    cur = N.current_items(_df(spark, rows, schemas.STORIES))
    assert sorted((r["id"], r["score"]) for r in cur.collect()) == [(1, 9), (2, None)]
    assert N.story_count(_df(spark, rows, schemas.STORIES)).first()[0] == 1


def test_thread_roots_and_reply_counts(spark):
    t = dt.datetime(2012, 1, 1)
    rows = [(1, "story", "a", t, "s", "u", None, 1, None, None, t),
            (2, "comment", "b", t, None, None, "c", None, 1, None, t),
            (3, "comment", "c", t, None, None, "c", None, 2, None, t),
            (4, "comment", "d", t, None, None, "c", None, 3, None, t),
            (5, "story", "e", t, "s2", "v", None, 1, None, None, t)]
    items = _df(spark, rows, schemas.STORIES)
    roots = sorted(tuple(r) for r in N.comment_thread_roots(items).collect())
    assert roots == [(2, 1, "story", 1), (3, 1, "story", 2), (4, 1, "story", 3)]
    counts = sorted(tuple(r) for r in N.story_comment_counts(items).collect())
    assert counts == [(1, 3, 3), (5, 0, 0)]


def _survey(spark, rows, name="thads2005_a.txt"):
    return _df(spark, [(name, i + 1, line) for i, line in enumerate(rows)],
               schemas.SURVEY_LINES)


def _line2005(age, region, persons, income, location, tenure):
    fields = ["0"] * 85
    fields[1], fields[4], fields[3], fields[32], fields[75], fields[79] = (
        f"'{age}'", f"'{region}'", f" {persons} ", f"'{income}'", f"'{location}'",
        f"'{tenure}'")
    return ",".join(fields)


def test_housing_rating_income_and_published_scale(spark):
    lines = _survey(spark, [_line2005(34, 1, 2, 50000, "1", "1 Owner"),
                            _line2005(47, 1, -6, -9, "1", "2 Renter"),
                            _line2005(-9, 1, 2, 1, "1", "x")])
    summary = H.housing_summary(lines).first()
    assert (summary["households"], summary["avg_rating"], summary["avg_income"]) == (2, 8.0, 25000.0)
    assert H.housing_rating_index(lines).first()["published_rating"] == 4.0
    assert tuple(H.housing_earner_income(lines).first())[3:] == (1, 50000.0)


def test_malformed_lines_are_quarantined_but_invalid_age_is_dropped(spark):
    lines = _survey(spark, ["HEADER,AGE,REGION", "'1','2'",
                            ",".join(["0", "-9"] + ["junk"] * 83),
                            _line2005(30, 2, 1, "abc", "-5", "Own")])
    households, quarantine = H.rate_households(lines)
    assert households.count() == 0
    assert sorted(r["line_no"] for r in quarantine.collect()) == [1, 2, 4]


def test_vintage_from_file_name(spark):
    names = ["thads2003_2013.txt", "thads1999.txt", "other2005.txt", "thads2007_x.txt"]
    df = spark.createDataFrame([(n, 1, "x") for n in names], schemas.SURVEY_LINES)
    got = {r["file_name"]: (r["accepted"], r["year"])
           for r in H.survey_file_inventory(df).collect()}
    assert got == {"thads2003_2013.txt": (True, 2013), "thads1999.txt": (False, None),
                   "other2005.txt": (False, None), "thads2007_x.txt": (True, 2007)}


def test_summary_text_lines_round_half_up_and_blank_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "City", 2003, 3, 0.00125, 0.125),
                                (2, "Suburban", 2005, 1, None, None)],
                               "region int, location string, year int, households long, "
                               "avg_rating double, avg_income double")
    key, value = H.summary_lines(df)
    out = os.path.join(scratch, f"text-{uuid.uuid4().hex[:8]}")
    write_keyed_text(df, key, value, out, order=[F.col("region")])
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert sorted(lines) == ["1, City, 2003\t3,0.0013,0.13", "2, Suburban, 2005\t1,,"]
    with pytest.raises(Exception):
        write_keyed_text(df, key, value, out, order=[F.col("region")])


def _film(spark, rows):
    return _df(spark, [(fid, f"T{fid}", None, 2006, lang, 3, 0.99, length, 9.99, "G", None, cat)
                       for fid, lang, length, cat in rows], schemas.FILM)


def test_half_even_rounding_of_exact_mean(spark):
    lengths = [100, 100, 100, 100, 100, 100, 100, 101]
    film = _film(spark, [(i, 1, n, 7) for i, n in enumerate(lengths)])
    category = _df(spark, [(7, "Drama")], schemas.CATEGORY)
    assert R.category_average_length(film, category).first()["avg_length"] == 100.12


def test_lone_category_is_both_extremes(spark):
    film = _film(spark, [(1, 1, 90, 3), (2, 1, 91, 3)])
    category = _df(spark, [(3, "Solo"), (4, "Empty")], schemas.CATEGORY)
    rows = [tuple(r) for r in R.category_length_extremes(film, category).collect()]
    assert rows == [(3, "Solo", 90.5), (3, "Solo", 90.5)]


def _rentals(spark, rows):
    return _df(spark, [(rid, rd, inv, cust, ret, 1, lu) for rid, rd, inv, cust, ret, lu in rows],
               schemas.RENTAL)


def test_include_by_whole_name_exclude_by_prefix(spark):
    category = _df(spark, [(1, "Action"), (2, "Comedy Drama"), (3, "Action Kids")],
                   schemas.CATEGORY)
    film = _film(spark, [(10, 1, 90, 1), (20, 1, 90, 2), (30, 1, 90, 3)])
    inventory = _df(spark, [(100, 10, 1), (200, 20, 1), (300, 30, 1)], schemas.INVENTORY)
    renters = _df(spark, [(c, 1, f"F{c}", f"L{c}", None, 1, 1, "2020-01-01") for c in (1, 2, 3)],
                  schemas.RENTERS)
    ts = "2020-01-01 10:00:00"
    rental = _rentals(spark, [(1, ts, 100, 1, None, ts), (2, ts, 100, 1, None, ts),
                              (3, ts, 100, 2, None, ts), (4, ts, 200, 2, None, ts),
                              (5, ts, 300, 3, None, ts)])
    got = R.customers_with_without_category(rental, inventory, film, category, renters)
    assert [r["customer_id"] for r in got.collect()] == [1]


def test_calendar_days_and_missing_returns(spark):
    staff = _df(spark, [(1, "Mike", "M", 1, None, 1, 1, "u", "p")], schemas.STAFF)
    inventory = _df(spark, [(100, 10, 1), (200, 20, 2)], schemas.INVENTORY)
    rental = _rentals(spark, [
        (1, "2020-01-01 23:59:00", 100, 1, "2020-01-11 00:01:00", "x"),
        (2, "2020-01-01 10:00:00", 100, 1, "", "x"),
        (3, "2020-01-01 10:00:00", 200, 1, "2020-01-11 10:00:00", "x")])
    assert R.films_rented_for_days(staff, inventory, rental).first()[0] == 1
    none = rental.where(F.lit(False))
    assert R.films_rented_for_days(staff, inventory, none).first()[0] == 0


def test_cast_rows_count_each_time_and_null_actors_do_not(spark):
    film_actor = _df(spark, [(1, 10), (1, 10), (2, 10), (None, 20), (None, 20), (None, 20),
                             (3, 30), (4, 30), (5, 40), (2, 40), (6, 40)], schemas.FILM_ACTOR)
    actor = _df(spark, [(1, "A", "Same"), (2, "B", "Same"), (3, "C", "Z"), (4, "D", "Z"),
                        (5, "A", "Same"), (6, "E", "Y")], schemas.ACTOR)
    got = [r["actor_id"] for r in R.largest_cast_actors(film_actor, actor).collect()]
    assert got == [1, 5, 2, 6]
    film = _film(spark, [(10, 1, 90, 1), (30, 1, 90, 1), (40, 1, 90, 1)])
    language = _df(spark, [(1, "English")], schemas.LANGUAGE)
    assert R.top_actor_in_language(film, film_actor, actor, language).first()["actor_id"] == 1


def test_csv_export_refuses_existing_folder_and_reads_back(spark, scratch):
    df = spark.createDataFrame([(1, " padded ", None), (2, 'say "x"', "")],
                               "id long, a string, b string")
    out = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    write_csv(df, out, single_file=True)
    back = [tuple(r) for r in read_csv(spark, out, "id long, a string, b string").collect()]
    # With an empty null token an empty string reads back as missing, which is
    # how the rental jobs treat empty dates anyway; spaces and quotes survive.
    assert back == [(1, " padded ", None), (2, 'say "x"', None)]
    with pytest.raises(Exception):
        write_csv(df, out)


def test_saved_table_is_replaced_without_deleting_earlier_data(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = save_table(spark.range(3), name)
    first_files = first.inputFiles()
    second = save_table(spark.range(5), name)
    assert spark.table(name).count() == 5 and second.count() == 5
    assert spark.read.parquet(os.path.dirname(first_files[0])).count() == 3


def test_csv_job_fails_if_output_exists(spark):
    csv_dir = tempfile.mkdtemp(prefix="csv-in-")
    write_csv(_film(spark, [(1, 1, 90, 3)]), os.path.join(csv_dir, "film.csv"))
    write_csv(_df(spark, [(3, "Solo")], schemas.CATEGORY), os.path.join(csv_dir, "category.csv"))
    out = os.path.join(csv_dir, "answer")
    got = R.run_csv_export(spark, "category_average_length", csv_dir, out).collect()
    assert [tuple(r) for r in got] == [(3, "Solo", 90.0)]
    with pytest.raises(Exception):
        R.run_csv_export(spark, "category_average_length", csv_dir, out)


def test_catalog_table_by_run_time_name(spark):
    from quarry.sources.tables import read_catalog_table
    name = f"t_{uuid.uuid4().hex[:8]}"
    save_table(spark.range(4), name)
    assert read_catalog_table(spark, name).count() == 4
    assert read_catalog_table(spark, f"default.{name}").count() == 4
    with pytest.raises(Exception):
        read_catalog_table(spark, f"{name}; DROP TABLE {name}").count()
    assert spark.catalog.tableExists(name)


def test_sinks_refuse_modes_that_delete(spark, scratch):
    from quarry.sources.files import write_parquet
    out = os.path.join(scratch, f"safe-{uuid.uuid4().hex[:8]}")
    with pytest.raises(ValueError):
        write_parquet(spark.range(2), out, mode="overwrite")
    with pytest.raises(ValueError):
        write_csv(spark.range(2), out, mode="overwrite")
    write_parquet(spark.range(2), out)
    write_parquet(spark.range(3), out, mode="append")
    assert spark.read.parquet(out).count() == 5
