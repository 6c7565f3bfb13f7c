"""Test approximations and models against exact results, brute force and held-out cells."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mastbook.codebooks import LAYERS
from mastbook.plans.history.registers import SKETCHED_COLUMNS, approx_archive_counts
from mastbook.plans.inventory.spectrum import approx_power_quantiles
from mastbook.plans.models import mimo
from mastbook.plans.models.anomalies import (
    config_anomaly_scores,
    learn_dependency_tree,
    with_anomaly_score,
)
from mastbook.plans.models.archetypes import site_archetypes
from mastbook.plans.models.templates import FEATURE_PARAMETERS, similar_stations
from mastbook.schemas import Table
from tests.sketch import SourceTablesBuilder
from tests.support import to_multiset, run_reference_query, make_df, write_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def test_archive_counts_are_within_five_percent(spark, source):
    records_by_period = defaultdict(list)
    for record in run_reference_query(source, "lte_records"):
        if record["is_primary"]:
            records_by_period["all"].append(record)
            records_by_period[f"{record['dump_date']:%Y-%m}"].append(record)
    estimates = approx_archive_counts(spark, source).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (p, len(records_by_period[p])) for p in records_by_period
    )
    for row in estimates:
        for metric, column in SKETCHED_COLUMNS.items():
            exact_count = len(
                {record[column] for record in records_by_period[row.period]} - {None}
            )
            assert abs(row[metric] - exact_count) <= max(2, 0.05 * exact_count)


def test_power_quantiles_are_within_one_percent_rank_error(spark, source):
    powers = defaultdict(set)
    for cell in run_reference_query(source, "lte_cells"):
        if cell["Layer"] and cell["pMax"] is not None:
            powers[cell["Layer"]].add((cell["CELLID"], cell["pMax"]))
    rows = approx_power_quantiles(spark, source).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (k, p) for k in powers for p in (5, 25, 50, 75, 95)
    )
    for layer, percentile, count, estimate in rows:
        values = [power for _, power in powers[layer]]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) * count / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) * count / 100 - 1
        )


def test_similar_stations_approximate_brute_force_search(spark, source):
    features = defaultdict(set)
    for cell in run_reference_query(source, "lte_wide"):
        for name in FEATURE_PARAMETERS:
            if cell["Layer"] and cell[name] is not None:
                features[cell["MRBTS"]].add((cell["Layer"], name, cell[name]))

    def jaccard_similarity(a, b):
        return (
            len(features[a] & features[b]) / len(features[a] | features[b]) if b else 0
        )

    rows = similar_stations(spark, source).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (s, len(features[s])) for s in features
    )
    num_within_tolerance = 0
    for station, _, neighbour, similarity in rows:
        assert neighbour != station and similarity == pytest.approx(
            jaccard_similarity(station, neighbour)
        )
        num_within_tolerance += (
            similarity
            >= max(jaccard_similarity(station, s) for s in features if s != station)
            - 0.15
        )
    assert num_within_tolerance >= 0.97 * len(rows)


def test_archetypes_fit_at_least_as_well_as_five_most_common_patterns(spark, source):
    layers_by_site = defaultdict(set)
    for cell in run_reference_query(source, "lte_cells"):
        if cell["Layer"] and cell["Site"] is not None:
            layers_by_site[cell["Site"]].add(cell["Layer"])
    vectors = {
        site: np.array([int(layer in layers_by_site[site]) for layer in LAYERS])
        for site in layers_by_site
    }
    rows = site_archetypes(spark, source).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (s, "".join(map(str, vectors[s]))) for s in vectors
    )
    assert len({row[1:3] for row in rows}) == len({row.pattern for row in rows})
    for row in rows:
        centroid = np.mean(
            [vectors[r.Site] for r in rows if r.archetype == row.archetype], axis=0
        )
        assert row.archetype in range(5)
        assert row.distance == pytest.approx(
            ((vectors[row.Site] - centroid) ** 2).sum()
        )

    top_patterns = [
        np.array(v)
        for v, _ in Counter(sorted(map(tuple, vectors.values()))).most_common(5)
    ]
    baseline_cost = sum(
        min(((vector - c) ** 2).sum() for c in top_patterns)
        for vector in vectors.values()
    )
    assert sum(row.distance for row in rows) <= baseline_cost + 1e-9


def test_mimo_model_predicts_all_held_out_cells(spark, source, tmp_path):
    columns = ("CELLID", "Layer", "FreqBW", "pMax", "TXRX", "dlMimoMode")
    labelled_cells = [
        cell for cell in run_reference_query(source, "lte_wide") if cell["dlMimoMode"]
    ]
    holdout_set = {
        tuple(cell[c] for c in columns)
        for cell in labelled_cells
        if cell["MRBTS"][-1] in "05"
    }
    training_set = {
        tuple(cell[c] for c in columns) for cell in labelled_cells
    } - holdout_set

    rows = mimo.mimo_mode_model(spark, source, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(holdout_set)
    assert {row.predicted_mode for row in rows} <= {
        example[5] for example in training_set
    }
    rules = spark.read.parquet(f"{tmp_path}/mimo_mode_rules").collect()
    assert sum(rule.examples for rule in rules if rule.specificity == 0) == len(
        training_set
    )

    if len(rows) >= 300:
        modes = defaultdict(list)
        for _, layer, _, _, antennas, mode in training_set:
            modes[layer, antennas].append(mode)
        fallback_mode = most_common_value(example[5] for example in training_set)
        baseline_correct = [
            (most_common_value(modes[r.Layer, r.TXRX]) or fallback_mode) == r.dlMimoMode
            for r in rows
        ]
        assert sum(row.predicted_mode == row.dlMimoMode for row in rows) >= sum(
            baseline_correct
        )


def test_mimo_rules_back_off_for_rare_and_unseen_features(spark):
    feature_schema = "Layer string, TXRX string, FreqBW string, pMax bigint"
    examples = (
        [("L700", "2TX", "a", 1, "usual")] * 9
        + [("L700", "2TX", "b", 1, "special")] * 4
        + [("L700", "2TX", "c", 1, "one-off")]
        + [(None, "2TX", None, None, "layerless")]
    )
    expected = [
        ("L700", "2TX", "b", 7, "special"),
        ("L700", "2TX", "c", 1, "usual"),
        (None, "2TX", "a", 1, "layerless"),
        ("L600", "8TX", None, None, "usual"),
    ]
    rules_df = mimo.train(
        make_df(spark, examples, f"{feature_schema}, dlMimoMode string")
    )
    cells_df = make_df(spark, [case[:4] for case in expected], feature_schema)
    assert to_multiset(mimo.predict(cells_df, rules_df)) == to_multiset(expected)


def test_every_cell_gets_one_finite_anomaly_score(spark, source):
    rows = config_anomaly_scores(spark, source).collect()
    cell_ids = {cell["CELLID"] for cell in run_reference_query(source, "lte_cells")}
    assert sorted(row.CELLID for row in rows) == sorted(cell_ids)
    assert all(math.isfinite(row.score) and row.unusual_parameter for row in rows)


def test_rare_combination_of_common_values_scores_highest(spark):
    noise = random.Random(11).choices(["p", "q", None], k=600)
    rows = [
        (n, f"layer{n % 3}", f"carrier{n % 3}", value) for n, value in enumerate(noise)
    ]
    rows.append((-1, "layer0", "carrier1", "p"))
    cells_df = make_df(
        spark, rows, "id int, layer string, carrier string, noise string"
    )

    tree = learn_dependency_tree(cells_df, ["layer", "carrier", "noise"])
    assert tree == {"layer": None, "carrier": "layer", "noise": None}
    scored = sorted(
        with_anomaly_score(cells_df, tree).collect(), key=lambda row: -row.score
    )
    assert scored[0].id == -1 and scored[0].score > scored[1].score + 8
    assert scored[0][-3:] == ("carrier", "carrier1", "layer=layer0")

    def negative_log_likelihood(row):
        total = 0
        for col_index, parent_index in ((1, None), (2, 1), (3, None)):
            group_rows = [
                other
                for other in rows
                if parent_index is None or other[parent_index] == row[parent_index]
            ]
            marginal_prob = sum(
                other[col_index] == row[col_index] for other in rows
            ) / len(rows)
            match_count = (
                sum(other[col_index] == row[col_index] for other in group_rows) - 1
            )
            total -= math.log2((match_count + marginal_prob) / len(group_rows))
        return total

    nll_by_id = {row[0]: negative_log_likelihood(row) for row in rows}
    mean_nll = sum(nll_by_id.values()) / len(rows)
    assert all(
        row.score == pytest.approx(nll_by_id[row.id] - mean_nll, abs=1e-5)
        for row in scored
    )


def test_cells_with_anomalous_hardware_or_barring_score_highest(spark, tmp_path):
    builder = SourceTablesBuilder()
    station_anomalies = {
        1: {"modules": "AAAZ"},
        2: {"sharing": [0, 7]},
        3: {"ips": ["a", "b", "c"]},
    }
    for station in range(1, 61):
        builder.station(station, **station_anomalies.get(station, {}))
        for cell in (1, 11):
            is_unbarred = (station, cell) != (4, 11)
            builder.add(
                Table.BARRING,
                int(is_unbarred),
                0,
                parent=builder.cell(f"{station}-{cell}"),
            )
    scored = config_anomaly_scores(
        spark, write_tables(tmp_path, builder.tables)
    ).collect()
    assert {row.CELLID: row.unusual_parameter for row in scored if row.score > 3} == {
        **dict.fromkeys(["1-1", "1-11"], "product"),
        **dict.fromkeys(["2-1", "2-11"], "Rfsharing"),
        **dict.fromkeys(["3-1", "3-11"], "addresses"),
        "4-11": "cellBarred",
    }
