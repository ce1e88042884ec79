"""Tests that trained models beat their baselines on held-out rows without data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod

from hopwright import Graph
from hopwright.learning.embeddings import embed_vertices
from hopwright.learning.friendships import (
    FriendshipModel,
    evaluate_friendship_prediction,
    predict_friendships,
)
from hopwright.operators import suggestions
from hopwright.queries import models
from hopwright.sources.tables import SCHEMAS, read_link_graph
from hopwright.sources.tables_sql import SOCIAL_GRAPH
from tests import brute_force
from tests.build import write_data_dir, random_edges, table, read_text_lines
from tests.compare import assert_rows_equal, collect_by_key, run_sql


def copy_data_with_overrides(data_dir, folder, **overrides):
    """Copy a data directory, replacing each table in `overrides` with the result of its SQL query."""
    tables = {
        name: run_sql(overrides.get(name, f"FROM {name}"), data_dir)[1]
        for name in SCHEMAS
    }
    return write_data_dir(folder, tables)


def test_topic_model_beats_majority_class_baseline(spark, medium_data, tmp_path):
    sql = "SELECT id, min(topic) FROM article_topics GROUP BY id HAVING count(DISTINCT topic) = 1"
    labels = dict(run_sql(sql, medium_data)[1])
    predictions = collect_by_key(
        models.article_topic_model(spark, medium_data, str(tmp_path))
    )
    held_out = [vertex for vertex in predictions if predictions[vertex][0]]
    assert set(held_out) == {
        v for v in predictions if v in labels and v.endswith(("0", "5"))
    }
    train_labels = [
        labels[v] for v in predictions if v in labels and not predictions[v][0]
    ]
    majority_class = max(set(train_labels), key=train_labels.count)
    accuracy = np.mean(
        [predictions[vertex][1] == labels[vertex] for vertex in held_out]
    )
    baseline = np.mean([labels[vertex] == majority_class for vertex in held_out])
    assert accuracy >= baseline + 0.3
    assert {topic for _, topic in predictions.values()} <= set(train_labels)
    assert (
        f"{accuracy:.3f}, baseline {baseline:.3f}"
        in read_text_lines(tmp_path / "summary")[0]
    )


def test_held_out_topics_do_not_affect_predictions(spark, small_data, tmp_path):
    relabel_sql = """
        SELECT id, CASE WHEN right(id, 1) IN ('0', '5') THEN topic || '?' ELSE topic END
        FROM article_topics
    """
    modified_dir = copy_data_with_overrides(
        small_data, tmp_path, article_topics=relabel_sql
    )
    expected = models.article_topic_model(spark, small_data).collect()
    assert_rows_equal(models.article_topic_model(spark, modified_dir), expected)


def test_age_model_beats_median_baseline(spark, medium_data, tmp_path):
    sql = "SELECT id, max(age) FROM people WHERE age BETWEEN 1 AND 120 AND id NOTNULL GROUP BY id"
    labels = dict(run_sql(sql, medium_data)[1])
    predictions = collect_by_key(models.age_model(spark, medium_data, str(tmp_path)))
    held_out = [person for person in predictions if predictions[person][0]]
    assert set(held_out) == {
        person for person in labels if person.endswith(("0", "1", "2"))
    }
    median = np.median(
        [age for person, age in labels.items() if not predictions[person][0]]
    )
    mae = np.mean([abs(predictions[person][1] - labels[person]) for person in held_out])
    baseline = np.mean([abs(median - labels[person]) for person in held_out])
    assert mae <= 0.7 * baseline
    assert all(1 <= age <= 120 for _, age in predictions.values())
    assert (
        f"{mae:.3f}, baseline {baseline:.3f}"
        in read_text_lines(tmp_path / "summary")[0]
    )


def test_held_out_ages_do_not_affect_predictions(spark, small_data, tmp_path):
    relabel_sql = """
        SELECT id, name, if(right(id, 1) IN ('0', '1', '2') AND age BETWEEN 1 AND 120, 111, age)
        FROM people
    """
    actual_df = models.age_model(
        spark, copy_data_with_overrides(small_data, tmp_path, people=relabel_sql)
    )
    assert_rows_equal(actual_df, models.age_model(spark, small_data).collect())


def test_link_model_recalls_held_out_friendships(spark, medium_data, tmp_path):
    sql = f"WITH {SOCIAL_GRAPH} SELECT src, dst FROM friends"
    friends = {frozenset(pair) for pair in run_sql(sql, medium_data)[1]}
    held_out = {pair for pair in friends if len({person[-1] for person in pair}) == 1}
    predictions = collect_by_key(
        models.friend_link_model(spark, medium_data, str(tmp_path)), "id", "candidate"
    )
    for pair, (position, _, is_hidden_friend) in predictions.items():
        assert 1 <= position <= 10 and pair[0] != pair[1]
        assert (
            is_hidden_friend
            == (frozenset(pair) in held_out)
            == (frozenset(pair) in friends)
        )
    recall = len(held_out & set(map(frozenset, predictions))) / len(held_out)
    assert recall >= 0.3
    assert f"{recall:.3f}" in read_text_lines(tmp_path / "summary")[0]


def test_held_out_relations_do_not_affect_candidates(spark, small_data, tmp_path):
    train_relations_sql = "FROM relations WHERE right(src, 1) <> right(dst, 1)"
    actual_df = models.friend_link_model(
        spark,
        copy_data_with_overrides(small_data, tmp_path, relations=train_relations_sql),
    )
    expected_df = models.friend_link_model(spark, small_data)
    assert_rows_equal(
        actual_df.drop("is_hidden_friend"),
        expected_df.drop("is_hidden_friend").collect(),
    )


def brute_force_top_k(ages, edges, model, k):
    """Score every friend-of-friend candidate and yield the top k for each person."""
    friends = brute_force.build_undirected_adjacency(edges)

    def score(person, candidate):
        age, candidate_age = ages[person], ages[candidate]
        has_both_ages = None not in (age, candidate_age)
        terms = [
            model.log_common * math.log(len(friends[person] & friends[candidate])),
            *(
                model.log_degree * math.log(len(friends[vertex]))
                for vertex in (person, candidate)
            ),
            (
                model.age_gap * min(abs(age - candidate_age), 20)
                if has_both_ages
                else model.age_unknown
            ),
        ]
        return 1 / (
            1
            + math.exp(
                -model.intercept - sum(round(1e6 * term) for term in terms) / 1e6
            )
        )

    for person, direct_friends in friends.items():
        candidates = (
            set().union(*(friends[friend] for friend in direct_friends))
            - direct_friends
            - {person}
        )
        top_k = sorted(
            candidates, key=lambda candidate: (-score(person, candidate), candidate)
        )[:k]
        yield from (
            (person, candidate, n, score(person, candidate))
            for n, candidate in enumerate(top_k, 1)
        )


def test_ranks_all_friends_of_friends_regardless_of_id_mapping(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "HUB_DEGREE", 12)
    monkeypatch.setattr(suggestions, "MAX_LISTED_HUBS", 2)
    rng = random.Random(5)
    model = FriendshipModel(0.8, -0.3, -0.1, -0.5, -1.0)
    ages = {person: rng.choice([None, 20, 21, 30, 60]) for person in range(120)}
    edges = [edge[:2] for edge in random_edges(5, 120, 60)]
    edges += [
        (hub, n) for hub in (3, 40, 77, 119) for n in range(120) if rng.random() < 0.5
    ]
    scores = []
    for format_id in (lambda n: f"p{n:03}", lambda n: f"q{n * 37 % 120}"):
        age_by_id = {format_id(person): age for person, age in ages.items()}
        pairs = [tuple(map(format_id, edge)) for edge in edges]
        vertices_df = table(spark, "id STRING, age INT", age_by_id.items())
        graph = Graph(vertices_df, table(spark, "relations", pairs))
        predictions_df = predict_friendships(graph, model, k=3).checkpoint()
        assert_rows_equal(
            predictions_df, brute_force_top_k(age_by_id, pairs, model, k=3)
        )
        score_by_position = collect_by_key(
            predictions_df.drop("candidate"), "id", "position"
        )
        scores.append(
            [
                score_by_position.get((format_id(n), position))
                for n in ages
                for position in (1, 2, 3)
            ]
        )
    assert scores[0] == scores[1]


def test_summary_reports_cosine_fallback_when_model_cannot_be_trained(spark):
    people_df = table(spark, "id STRING, age INT", zip("ab"))
    result = evaluate_friendship_prediction(
        Graph(people_df, table(spark, "relations", ["ab"])), lit(False)
    )
    assert "ranked by cosine" in str(result)


def test_embeddings_distinguish_held_out_links_from_random_pairs(spark, medium_data):
    graph = read_link_graph(spark, medium_data).where_edges(col("src") != col("dst"))
    is_held_out = (
        pmod(F.hash(least("src", "dst"), greatest("src", "dst")), lit(10)) == 0
    )
    vectors = collect_by_key(embed_vertices(graph.where_edges(~is_held_out)))
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    random_choice = random.Random(0).choice
    ids = sorted(vectors)
    link_scores_higher = [
        np.dot(vectors[src], vectors[dst])
        > np.dot(vectors[src], vectors[random_choice(ids)])
        for src, dst, _ in sorted(graph.where_edges(is_held_out).known_edges.collect())
    ]
    assert np.mean(link_scores_higher) >= 0.7
