"""Test model quality on held-out data and check that held-out data does not leak into predictions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from routeloom.core.frames import create_literal_df
from routeloom.core.storage import write_table
from routeloom.graph.links import to_undirected_pairs, links
from routeloom.models import (
    codeshare,
    country,
    equipment,
    evaluation,
    gravity,
    regions,
    suggestions,
)
from routeloom.operators.markets import clean_routes_with_codeshare_flag
from routeloom.queries import inputs, models
from routeloom.queries.inputs_sql import MERGED_CTE
from routeloom.schemas import AIRPORTS, ROUTE_ENDPOINT_COLUMNS, ROUTE_KEY
from tests import odd_data
from tests.brute_force import Network
from tests.support import (
    make_airport,
    bag,
    collect_by_key,
    great_circle_km,
    open_duckdb,
    vector,
)


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, data_dir, tmp_path):
    return (
        data_dir
        if request.param == "supplied"
        else odd_data.write_folder(tmp_path, **odd_data.TABLES)
    )


def replace_held_out_values(df, column: str, value, *id_columns: str):
    return df.withColumn(
        column, when(evaluation.is_held_out(*id_columns), value).otherwise(col(column))
    )


def test_holdout_split_uses_id_sum_without_overflow(spark):
    pairs = [(2**63 - 1, 2**63 - 5), (2**63 - 1, 2**63 - 1), (-7, 2), (-7, 1)]
    held_out_flags_df = create_literal_df(spark, pairs, "a long, b long").select(
        evaluation.is_held_out("a", "b")
    )
    assert [row[0] for row in held_out_flags_df.collect()] == [
        (a + b) % 5 == 0 for a, b in pairs
    ]


def test_auc_gives_half_credit_for_ties(spark):
    rows = [
        (True, True, 0.9),
        (True, True, 0.5),
        (True, False, 0.5),
        (True, False, 0.1),
        (False, False, 1.0),
    ]
    scored_df = create_literal_df(
        spark, rows, "held_out boolean, actual boolean, chance double"
    )
    assert evaluation.held_out_auc(scored_df, "actual", "chance") == 3.5 / 4


def test_equipment_model_beats_most_frequent_type_per_airline_baseline(spark, data_dir):
    rows = models.predict_equipment(spark, data_dir).collect()
    assert len(rows) == inputs.merged(spark, data_dir).count()
    type_counts_by_airline = defaultdict(Counter)
    for row in rows:
        if row.actual_type and not row.held_out:
            type_counts_by_airline[row.airline][row.actual_type] += 1
    baseline_predictions = {
        airline: max(counts, key=counts.get)
        for airline, counts in type_counts_by_airline.items()
    }
    held_out_rows = [row for row in rows if row.actual_type and row.held_out]
    baseline_accuracy = np.mean(
        [
            baseline_predictions.get(row.airline) == row.actual_type
            for row in held_out_rows
        ]
    )
    assert (
        np.mean([row.predicted_type == row.actual_type for row in held_out_rows])
        >= baseline_accuracy + 0.05
    )
    assert {row.predicted_type for row in rows} <= set().union(
        *type_counts_by_airline.values()
    )


def test_equipment_model_ignores_held_out_labels(spark, folder, tmp_path):
    routes_df = inputs.measured(spark, folder)
    original, perturbed = (
        bag(
            equipment.predict_equipment(df, str(tmp_path / "model")).predictions,
            *ROUTE_KEY,
            "predicted_type",
        )
        for df in (
            routes_df,
            replace_held_out_values(
                routes_df, "equipment", "XXX", *ROUTE_ENDPOINT_COLUMNS
            ),
        )
    )
    assert original == perturbed


def test_equipment_model_falls_back_to_distance_band_then_all_routes(spark):
    training_rows = [
        ("ZA", 100.0, "small"),
        ("ZB", 100.0, "tiny"),
        ("ZB", 100.0, "tiny"),
        *[("ZB", 9000.0, "large")] * 3,
    ]
    model = equipment.fit(
        create_literal_df(
            spark,
            training_rows,
            "airline string, distance_km double, actual_type string",
        )
    )
    routes_df = create_literal_df(
        spark,
        [("ZA", 100.0), ("new", 100.0), ("ZB", 0.0)],
        "airline string, distance_km double",
    )
    assert collect_by_key(equipment.predict(routes_df, model).drop("distance_km")) == {
        "ZA": "small",
        "new": "tiny",
        "ZB": "large",
    }
    assert bag(equipment.predict(routes_df, model.limit(0)), "predicted_type") == {
        (None,): 3
    }


def test_codeshare_model_meets_minimum_auc(spark, data_dir):
    scored_df = models.predict_codeshare(spark, data_dir)
    assert evaluation.held_out_auc(scored_df, "is_codeshare", "probability") >= 0.65


def test_codeshare_model_scores_every_row_and_ignores_held_out_labels(
    spark, folder, tmp_path
):
    labelled_df = clean_routes_with_codeshare_flag(inputs.raw_routes(spark, folder))
    original, perturbed = (
        bag(
            codeshare.predict_codeshare(df, str(tmp_path / "model")).predictions,
            *ROUTE_KEY,
            "probability",
        )
        for df in (
            labelled_df,
            replace_held_out_values(
                labelled_df, "is_codeshare", True, *ROUTE_ENDPOINT_COLUMNS
            ),
        )
    )
    assert original == perturbed and original.total() == labelled_df.count()
    assert all(0 < row[-1] < 1 for row in original)


def test_country_model_meets_minimum_accuracy(spark, data_dir):
    predictions_df, _, reported_accuracy = country.fill_missing_country(
        inputs.airports(spark, data_dir)
    )
    held_out_rows = predictions_df.filter("held_out AND country IS NOT NULL").collect()
    assert reported_accuracy == pytest.approx(
        np.mean([row.predicted_country == row.country for row in held_out_rows])
    )
    assert reported_accuracy >= 0.7


def test_country_model_predicts_every_row_and_ignores_held_out_labels(spark, folder):
    airports_df = inputs.airports(spark, folder)
    original, perturbed = (
        bag(
            country.fill_missing_country(df).predictions,
            "latitude",
            "longitude",
            "predicted_country",
        )
        for df in (
            airports_df,
            replace_held_out_values(airports_df, "country", "Nowhere", "airport_id"),
        )
    )
    assert original == perturbed and original.total() == airports_df.count()
    assert len({row[:2] for row in original if row[2] is not None}) == len(original)


def test_gravity_model_matches_least_squares_fit(spark, folder, tmp_path):
    flows_sql = f"""
        WITH {MERGED_CTE}
        SELECT source_country, dest_country, count(*) AS routes, avg(distance_km) AS km,
            sum(routes) OVER (PARTITION BY source_country), sum(routes) OVER (PARTITION BY dest_country)
        FROM merged WHERE source_country <> dest_country GROUP BY 1, 2 HAVING km > 0"""
    rows = open_duckdb(folder).sql(flows_sql).fetchall()
    log_values = np.log(np.array([row[2:] for row in rows], dtype=float))
    design_matrix = np.column_stack([np.ones(len(rows)), log_values[:, 1:]])
    fitted_values = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, log_values[:, 0])[0]
    )
    expected = {
        row[:2]: pytest.approx((*row[2:4], fitted, row[2] / fitted), rel=1e-8)
        for row, fitted in zip(rows, fitted_values)
    }
    result_df = gravity.gravity_model(
        inputs.measured(spark, folder, "country"), str(tmp_path / "model")
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == expected
    assert spark.read.parquet(str(tmp_path / "model")).count() == 4


def test_gravity_model_handles_underdetermined_system(spark, tmp_path):
    rows = [("A", "B", 100.0)] * 3 + [("B", "A", 100.0)]
    routes_df = create_literal_df(
        spark, rows, "source_country string, dest_country string, distance_km double"
    )
    ratios_df = gravity.gravity_model(routes_df, str(tmp_path)).select(
        "source_country", "service_ratio"
    )
    assert collect_by_key(ratios_df) == pytest.approx({"A": 1, "B": 1})


def test_regions_converge_to_compact_clusters(spark, data_dir):
    has_valid_coordinates = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)"
    sql = f"SELECT airport_id, min((latitude, longitude)) FROM staged_airports WHERE {has_valid_coordinates} GROUP BY 1"
    positions = dict(open_duckdb(data_dir).sql(sql).fetchall())
    assignments = collect_by_key(models.airport_regions(spark, data_dir))
    centroids = {
        region: (latitude, longitude)
        for region, latitude, longitude, _ in assignments.values()
    }
    assert assignments.keys() == positions.keys() and centroids.keys() <= set(range(20))

    cost, vector_sums = 0.0, defaultdict(float)
    for airport_id, (region, _, _, km) in assignments.items():
        distances = {
            candidate: great_circle_km(positions[airport_id], centroid)
            for candidate, centroid in centroids.items()
        }
        assert (
            km == pytest.approx(distances[region], abs=1e-6)
            and km <= min(distances.values()) + 1e-3
        )
        cost += np.sum(
            (vector(*positions[airport_id]) - vector(*centroids[region])) ** 2
        )
        vector_sums[region] += vector(*positions[airport_id])
    assert (
        2 * (len(positions) - sum(map(np.linalg.norm, vector_sums.values())))
        >= 0.98 * cost
    )
    assert cost <= 0.1 * 2 * (
        len(positions) - np.linalg.norm(sum(vector_sums.values()))
    )


def test_regions_support_antimeridian_and_new_airports(spark, tmp_path):
    rows = [
        make_airport(1, 5, 179),
        make_airport(2, 5, -179),
        make_airport(3, 50, 0),
        make_airport(4, 52, 0),
        make_airport(5, 0, 0),
    ]
    assignments = collect_by_key(
        regions.airport_regions(
            create_literal_df(spark, rows, AIRPORTS), str(tmp_path), regions=2
        )
    )
    assert (
        assignments[1][0] == assignments[2][0] != assignments[3][0] == assignments[4][0]
        and 5 not in assignments
    )
    assert abs(assignments[1][2]) == pytest.approx(180)
    new_airports_df = create_literal_df(
        spark, [(6, 0.0, -170.0)], "airport_id long, latitude double, longitude double"
    )
    assert (
        regions.assign_regions(new_airports_df, spark.read.parquet(str(tmp_path)))
        .first()
        .region_id
        == assignments[1][0]
    )


def test_suggestions_meet_minimum_recall_on_held_out_edges(spark, data_dir):
    adjacency = Network(data_dir).partners
    rows = models.suggest_new_routes(spark, data_dir).collect()
    held_out_edges = {
        (node, neighbour)
        for node, neighbours in adjacency.items()
        for neighbour in neighbours
        if (node + neighbour) % 5 == 0
    }
    ranks = defaultdict(dict)
    for node, rank, suggested, is_held_out in rows:
        assert suggested != node and is_held_out == (
            (node, suggested) in held_out_edges
        ) == (suggested in adjacency[node])
        ranks[node][suggested] = rank
    assert all(
        sorted(node_ranks.values()) == [1, 2, 3, 4, 5][: len(node_ranks)]
        for node_ranks in ranks.values()
    )
    assert sum(row.is_hidden_partner for row in rows) >= 0.2 * len(held_out_edges)


def test_suggestions_match_exact_top_k_scores(spark, folder, tmp_path):
    adjacency = Network(folder).partners
    scores = defaultdict(Counter)
    for neighbours in list(adjacency.values()):
        affinity = {
            node: (len(adjacency[node] & neighbours) + 1) / len(neighbours)
            for node in neighbours
        }
        for node in neighbours:
            for candidate in neighbours - adjacency[node] - {node}:
                scores[node][candidate] = max(
                    scores[node][candidate], affinity[node] * affinity[candidate]
                )
    expected = {
        (node, rank): score
        for node, node_scores in scores.items()
        for rank, (_, score) in enumerate(node_scores.most_common(3), 1)
    }
    pairs_df = write_table(
        to_undirected_pairs(links(*inputs.staged(spark, folder))),
        str(tmp_path / "pairs"),
    )
    rows = suggestions.suggest_partners(pairs_df, k=3, sortable_partners=10).collect()
    assert {(row.airport_id, row.rank): row.score for row in rows} == pytest.approx(
        expected
    )
