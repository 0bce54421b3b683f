"""Tests for ML jobs, using exact results where possible and held-out evaluation otherwise."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from operator import eq

import numpy as np
import pytest

from tablewash.errors import NotConvergedError
from tablewash.models import linkage, offsets, recommender, revenue, synonyms
from tablewash.operators.windows import GROUP_LIMIT_SETTING
from tablewash.plans.catalogue_sql import CLEAN_METADATA
from tablewash.plans.fields import SYNONYMS
from tablewash.plans.ratings import filter_in_range, load_ratings
from tablewash.plans.wiki_sql import SCREEN_FILM_RECORDS
from tests.odd_tables import listing, page
from tests.support import assert_same_rows, read_rows, run_duckdb_query, write_tables


def filter_non_null_keys(rows):
    return [row for row in rows if None not in (row["user_id"], row["movie_id"])]


def filter_valid_ratings(rows):
    return [
        row for row in filter_non_null_keys(rows) if 0.5 <= (row["rating"] or 0) <= 5
    ]


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_adjusted_scores_match_least_squares_solution(spark, data_dir):
    rows = filter_valid_ratings(read_rows(data_dir, "ratings"))
    scores = (
        offsets.adjusted_movie_scores(spark, data_dir).orderBy("movie_id").collect()
    )
    assert [row.movie_id for row in scores] == sorted({row["movie_id"] for row in rows})
    if not rows:
        return
    user_idx = np.unique_inverse([row["user_id"] for row in rows]).inverse_indices
    movie_idx = np.unique_inverse([row["movie_id"] for row in rows]).inverse_indices
    ratings = np.array([row["rating"] for row in rows])
    residuals = ratings - ratings.mean()
    movie_bias = np.zeros(len(scores))
    for _ in range(300):
        user_bias = np.bincount(user_idx, residuals - movie_bias[movie_idx]) / (
            np.bincount(user_idx) + 10
        )
        movie_bias = np.bincount(movie_idx, residuals - user_bias[user_idx]) / (
            np.bincount(movie_idx) + 10
        )
    n = np.bincount(movie_idx)
    expected = np.column_stack(
        [n, np.bincount(movie_idx, ratings) / n, ratings.mean() + movie_bias]
    )
    np.testing.assert_allclose([row[1:] for row in scores], expected, rtol=0, atol=1e-7)


def test_user_skew_handling_preserves_results(spark, odd, configure):
    jobs = (offsets.predict_feed_ratings, recommender.recommend_movies)
    expected = [job(spark, odd).collect() for job in jobs]
    configure({GROUP_LIMIT_SETTING: "2"})
    for job, rows in zip(jobs, expected, strict=True):
        assert_same_rows(job(spark, odd), rows)


def test_bias_model_raises_when_not_converged(spark, odd):
    history = filter_in_range(load_ratings(spark, odd), "user_id", "movie_id")
    with pytest.raises(NotConvergedError):
        offsets.fit_bias_model(history, penalty=1.0, tolerance=1e-9, max_steps=1)


def test_predictions_beat_mean_baseline_on_feed_ratings(spark, data_dir):
    predictions = offsets.predict_feed_ratings(spark, data_dir).collect()
    feed = filter_valid_ratings(read_rows(data_dir, "rating_feed"))
    expected = [
        (row["feed_id"], row["user_id"], row["movie_id"], row["rating"]) for row in feed
    ]
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0.5 <= row.predicted <= 5 for row in predictions)
    distinct_predictions = {
        (row.user_id, row.movie_id, row.predicted) for row in predictions
    }
    assert len(distinct_predictions) == len(
        {prediction[:2] for prediction in distinct_predictions}
    )
    if len(predictions) >= 1000:
        mean = np.mean(
            [
                row["rating"]
                for row in filter_valid_ratings(read_rows(data_dir, "ratings"))
            ]
        )
        error = rmse(row.rating - row.predicted for row in predictions)
        assert error <= 0.8 * rmse(row.rating - mean for row in predictions)


def test_recommendations_are_unrated_ranked_and_beat_popularity_baseline(
    spark, data_dir
):
    rated_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for row in filter_non_null_keys(read_rows(data_dir, "ratings")):
        rated_by_user[row["user_id"]].add(row["movie_id"])
    feed_pairs = {
        (row["user_id"], row["movie_id"]) for row in read_rows(data_dir, "rating_feed")
    }
    user_counts = Counter(
        movie for movies in rated_by_user.values() for movie in movies
    )
    popular = sorted(user_counts, key=lambda movie: (-user_counts[movie], movie))
    for row in sorted(recommender.recommend_movies(spark, data_dir).collect()):
        assert (
            row.hit == ((row.user_id, row.movie_id) in feed_pairs)
            and 0 < row.score <= 1
        )
        recs_by_user[row.user_id].append(row)

    assert set(recs_by_user) <= set(rated_by_user)
    baseline_hits = 0
    for user, rated in rated_by_user.items():
        unrated = list(islice((movie for movie in popular if movie not in rated), 10))
        baseline_hits += sum((user, movie) in feed_pairs for movie in unrated)
        rows = recs_by_user[user]
        assert [row.place for row in rows] == list(range(1, len(unrated) + 1))
        assert len(
            {row.movie_id for row in rows if row.movie_id in user_counts} - rated
        ) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.movie_id))
    if baseline_hits >= 200:
        assert (
            sum(row.hit for rows in recs_by_user.values() for row in rows)
            > 1.1 * baseline_hits
        )


def test_recommendations_match_brute_force_top_n(spark):
    rng, n_movies = random.Random(6), 2500
    weights = {
        movie: [float(rng.randint(1, 50)), 1 / (1 + movie)] for movie in range(n_movies)
    }
    rated_by_user = [
        range(3),
        range(1020),
        range(2495),
        range(n_movies),
        rng.sample(range(n_movies), 2000),
    ]
    rated_by_user = dict(enumerate(map(set, rated_by_user * 2)))
    history = [
        (user, movie, user % 2, len(rated_by_user[user]))
        for user in rated_by_user
        for movie in rated_by_user[user]
    ]
    result = recommender.recommend(
        spark.createDataFrame(history, ["user_id", "movie_id", "taste", "n_rated"]),
        spark.createDataFrame(weights.items(), ["movie_id", "appeal"]),
        n=10,
    )
    expected = []
    for user, rated in rated_by_user.items():
        unrated = {
            movie: weights[movie][user % 2] for movie in weights if movie not in rated
        }
        top_n = sorted(unrated, key=lambda movie: (-unrated[movie], movie))[:10]
        total = sum(unrated.values())
        expected += [
            (user, rank, m, unrated[m] / total) for rank, m in enumerate(top_n, start=1)
        ]
    assert_same_rows(result, expected)


def test_revenue_estimates_beat_mean_baseline_on_held_out_movies(spark, data_dir):
    rows = revenue.estimate_missing_revenue(spark, data_dir).collect()
    split = "CASE WHEN coalesce(revenue, 0) <= 0 THEN 'unknown' WHEN src_pos % 5 = 0 THEN 'test'"
    sql = (
        f"SELECT src_pos, id, revenue, {split} ELSE 'train' END FROM ({CLEAN_METADATA})"
    )
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(sql, data_dir)[1])
    assert all(0 < row.estimate < math.inf for row in rows)
    held_out = [row for row in rows if row.split == "test"]
    if len(held_out) >= 50:
        mean = np.mean([math.log(row.revenue) for row in rows if row.split == "train"])
        error = rmse(math.log(row.estimate / row.revenue) for row in held_out)
        assert error <= 0.6 * rmse(math.log(row.revenue) - mean for row in held_out)


def test_held_out_revenues_do_not_leak_into_estimates(spark, sample, tmp_path):
    rows = read_rows(sample, "movie_metadata")
    altered = [
        {**row, "revenue": "1"} if row["src_pos"] % 5 == 0 else row for row in rows
    ]
    before, after = (
        revenue.estimate_missing_revenue(spark, tables)
        .select("src_pos", "estimate")
        .collect()
        for tables in (sample, write_tables(tmp_path, movie_metadata=altered))
    )
    assert_same_rows(after, before)


def test_linkage_precision_and_recall_on_held_out_records(spark, data_dir):
    links = linkage.learn_record_links(spark, data_dir).collect()
    catalogue_ids = dict(
        run_duckdb_query(f"SELECT src_pos, imdb_id FROM ({CLEAN_METADATA})", data_dir)[
            1
        ]
    )
    screened = {
        row[0]: row[1:3] for row in run_duckdb_query(SCREEN_FILM_RECORDS, data_dir)[1]
    }
    assert sorted(link.src_pos for link in links) == sorted(screened)
    for link in links:
        imdb_id, status = screened[link.src_pos]
        is_labelled = status == "kept" and imdb_id and imdb_id in catalogue_ids.values()
        expected_split = "train" if link.src_pos % 5 else "test"
        assert link.split == (expected_split if is_labelled else "unlabelled")
        assert (
            link.confidence is None
            if link.metadata_pos is None
            else 0 <= link.confidence <= 1
        )

    held_out = [link for link in links if link.split == "test"]
    if len(held_out) >= 50:
        matched = [link for link in held_out if link.metadata_pos is not None]
        n_correct = sum(
            catalogue_ids[link.metadata_pos] == screened[link.src_pos][0]
            for link in matched
        )
        assert n_correct >= 0.9 * len(matched) and n_correct >= 0.9 * len(held_out)


def test_candidate_links_dominate_all_eligible_catalogue_rows(spark):
    rng = random.Random(8)

    def make_movie():
        release_date = rng.choice(
            [None, date(2000, 1, 1), date(2000, 6, 1), date(2001, 1, 1)]
        )
        runtime, budget = rng.choices([None, 1.0, 2.0], k=2)
        box_office = rng.choice([None, 1e6, 1e6 + 1, 2e6])
        fields = (
            rng.choice([None, *"abc"]),
            release_date and release_date.year,
            release_date,
            runtime,
            budget,
        )
        return (*fields, box_office and round(box_office, -5), box_office)

    def to_df(movies):
        rows = [(pos, rng.randrange(3), *fields) for pos, fields in enumerate(movies)]
        df = spark.createDataFrame(
            rows, ["src_pos", "vote_count", *linkage.MATCH_FIELDS]
        )
        content = linkage.content(["title"], "runtime", "revenue")
        return df.withColumnRenamed("date", "release_date").select(
            "src_pos", "vote_count", content
        )

    records = [make_movie() for _ in range(40)]
    catalogue = [make_movie() for _ in range(400)]
    candidates = defaultdict(dict)
    for pos, row, features in linkage.find_candidate_links(
        to_df(records), to_df(catalogue)
    ).collect():
        candidates[pos][row.metadata_pos] = features

    for pos, record in enumerate(records):
        comparisons = np.array(
            [
                [0 if None in pair else 2 * eq(*pair) - 1 for pair in zip(record, m)]
                for m in catalogue
            ]
        )
        for index, agreement_mask in enumerate(comparisons > 0):
            if agreement_mask[0] or agreement_mask.sum() >= linkage.MIN_AGREEMENTS:
                n_matching = (comparisons[:, agreement_mask] > 0).all(axis=1).sum()
                features = np.append(comparisons[index], -np.log(n_matching))
                assert np.allclose(candidates[pos].get(index, features), features)
                assert any(
                    (other >= features - 1e-12).all()
                    for other in candidates[pos].values()
                )


def test_linkage_disambiguates_duplicate_titles_without_imdb_links(spark, tmp_path):
    movies = {
        movie_id: (1950 + movie_id % 20, 80 + movie_id // 20 * 10)
        for movie_id in range(1, 201)
    }
    tables = write_tables(
        tmp_path,
        movie_metadata=[
            listing(
                n,
                src_pos=-n,
                title="Home",
                release_date=f"{year}-06-01",
                runtime=str(minutes),
            )
            for n, (year, minutes) in movies.items()
        ],
        wiki_records=[
            {
                "src_pos": n,
                "rec": page(
                    n if n % 3 else None,
                    {"title": "Home", "Released": str(year), "Length": f"{minutes} m"},
                ),
            }
            for n, (year, minutes) in movies.items()
        ],
    )
    links = linkage.learn_record_links(spark, tables).select("src_pos", "metadata_pos")
    assert_same_rows(links, [(movie_id, -movie_id) for movie_id in movies])


def test_suggestions_recover_held_out_synonym_rules(spark, data_dir, sample):
    rows = synonyms.suggest_key_synonyms(spark, data_dir).collect()
    suggestions = {row.field: row for row in rows}
    assert all(0 <= score <= 1 for row in suggestions.values() for score in row[3:8])
    if data_dir == sample:
        known = [row for row in suggestions.values() if row.in_rules]
        assert len(known) >= 0.8 * sum(map(len, SYNONYMS.values()))
        assert len(known) >= 0.6 * len(suggestions)
        new = {
            row.field: row.target for row in suggestions.values() if not row.in_rules
        }
        assert {
            "Box Office": "Box office",
            "directed by": "Directed by",
        }.items() <= new.items()


def test_suggests_synonym_when_both_key_variants_are_rare(spark, tmp_path):
    rare_fields = [{"Choreographer": "Bo Birch"}] * 3 + [
        {"Choreographer(s)": "Cy Cedar"}
    ] * 2
    pages = [
        page(movie_id, fields)
        for movie_id, fields in enumerate([*rare_fields, *[{}] * 200])
    ]
    tables = write_tables(
        tmp_path,
        wiki_records=({"src_pos": pos, "rec": rec} for pos, rec in enumerate(pages)),
    )
    suggestions = synonyms.suggest_key_synonyms(spark, tables).select("field", "target")
    assert_same_rows(suggestions, [("Choreographer(s)", "Choreographer")])
