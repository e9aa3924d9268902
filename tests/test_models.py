"""Test exact models against brute-force results and predictive models against held-out outcomes."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from itemflow import ITEM_COLUMNS
from itemflow.functions.status import STATUS_CLASSES, STATUS_CODES
from itemflow.models.behaviour import SHARE_COLUMNS
from itemflow.queries import models
from tests.awkward_data import write_data_folder
from tests.frames import group_history_by_key, item, collect_records, read_table_rows

CUTOFF = datetime(2024, 3, 1)


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    positive_scores = np.array(
        [score for score, is_fault in scores_and_labels if is_fault]
    )[:, None]
    negative_scores = np.array(
        [score for score, is_fault in scores_and_labels if not is_fault]
    )
    return float(
        (positive_scores > negative_scores).mean()
        + (positive_scores == negative_scores).mean() / 2
    )


def count_transitions(history: list[dict]) -> np.ndarray:
    counts = np.zeros((4, 4))
    for from_state, to_state in pairwise(
        STATUS_CODES.get(row["status"], 4) - 1 for row in history
    ):
        counts[from_state, to_state] += 1
    return counts


def read_stored_item_histories(data_dir, *order_by):
    history_by_key = group_history_by_key(
        read_table_rows(data_dir, "status_updates"), *order_by
    )
    return [
        (row, history_by_key[row["item_id"]])
        for row in read_table_rows(data_dir, "stored_items")
    ]


def write_status_history_tables(tmp_path, item_rows, statuses_by_key):
    status_events = [
        (key, status)
        for key, statuses in statuses_by_key.items()
        for status in statuses
    ]
    updates = [
        {
            "seq": seq,
            "item_id": key,
            "status": status,
            "ts": datetime(2024, 1, 1) + timedelta(minutes=seq),
        }
        for seq, (key, status) in enumerate(status_events)
    ]
    items = [dict(zip(ITEM_COLUMNS, row)) for row in item_rows]
    return write_data_folder(tmp_path, stored_items=items, status_updates=updates)


def test_long_run_status_mix_matches_stationary_distribution(spark, any_dir, hot_keys):
    counts_by_name = defaultdict(lambda: np.zeros((4, 4)))
    for stored_item, history in read_stored_item_histories(any_dir, "seq"):
        counts_by_name[stored_item["name"]] += count_transitions(history)
    result = collect_records(models.long_run_status_mix(spark, any_dir))
    assert len(result) == 4 * sum(counts.any() for counts in counts_by_name.values())
    for row in result:
        counts = counts_by_name[row["name"]] + 1
        stationary = np.linalg.matrix_power(
            counts / counts.sum(axis=1, keepdims=True), 4096
        )[0]
        assert row["move_count"] == counts.sum() - 16
        assert row["long_run_share"] == pytest.approx(
            stationary[STATUS_CLASSES.index(row["status_class"])], abs=1e-9
        )


def test_anomaly_scores_equal_g_statistic_against_peer_items(spark, any_dir, hot_keys):
    transitions_by_key = {
        stored_item["item_id"]: (stored_item["name"], count_transitions(history))
        for stored_item, history in read_stored_item_histories(any_dir, "seq")
    }
    counts_by_name = defaultdict(lambda: np.zeros((4, 4)))
    for name, counts in transitions_by_key.values():
        counts_by_name[name] += counts
    global_counts = sum(counts_by_name.values(), np.ones((4, 4)))

    result = collect_records(models.unusual_item_histories(spark, any_dir))
    assert {row["item_id"] for row in result} == {
        key for key, (_, counts) in transitions_by_key.items() if counts.any()
    }
    assert result == sorted(result, key=lambda row: (-row["departure"], row["item_id"]))
    for position, row in enumerate(result, 1):
        name, observed = transitions_by_key[row["item_id"]]
        peer_counts = (
            counts_by_name[name]
            - observed
            + 20 * global_counts / global_counts.sum(axis=1, keepdims=True)
        )
        expected = (
            observed.sum(axis=1, keepdims=True)
            * peer_counts
            / peer_counts.sum(axis=1, keepdims=True)
        )
        nonzero = observed > 0
        assert row["review_position"] == position
        assert row["departure"] == pytest.approx(
            2
            * (observed[nonzero] * np.log(observed[nonzero] / expected[nonzero])).sum(),
            abs=1e-5,
        )


def test_anomalies_are_relative_to_items_with_same_name(spark, tmp_path):
    steady = ["normal"] * 12
    flapping = ["normal", "fault"] * 6
    logs = {
        f"{name}-{i}": log
        for name, log in (("pump", steady), ("relay", flapping))
        for i in range(20)
    }
    logs.update({"pump-0": flapping, "relay-0": steady})
    data_dir = write_status_history_tables(
        tmp_path, [item(key, name=key.partition("-")[0]) for key in logs], logs
    )
    top_anomalies = collect_records(models.unusual_item_histories(spark, data_dir))[:2]
    assert {
        (row["item_id"], row["from_class"], row["to_class"]) for row in top_anomalies
    } == {
        ("pump-0", "normal", "fault"),
        ("relay-0", "normal", "normal"),
    }


def test_next_fault_predictions_exceed_auc_threshold(spark, sample_dir):
    result = collect_records(models.predict_next_fault(spark, sample_dir))
    scores_and_labels = [
        (row["fault_chance"], row["next_is_fault"])
        for row in result
        if row["next_is_fault"] is not None
    ]
    assert area_under_curve(scores_and_labels) > 0.7


def test_predictions_cover_all_items_without_data_leakage(
    spark, awkward, awkward_dir, tmp_path, hot_keys
):
    result = {
        row["item_id"]: row
        for row in collect_records(models.predict_next_fault(spark, awkward_dir))
    }
    assert len(result) == len(awkward["stored_items"])
    for stored_item, history in read_stored_item_histories(awkward_dir, "ts", "seq"):
        row, future_updates = result[stored_item["item_id"]], [
            update for update in history if update["ts"] >= CUTOFF
        ]
        assert row["past_updates"] == len(history) - len(future_updates)
        assert row["next_is_fault"] == (
            future_updates[0]["status"] == "fault" if future_updates else None
        )
        assert 0 <= row["fault_chance"] <= 1

    past_updates = [
        update for update in awkward["status_updates"] if update["ts"] < CUTOFF
    ]
    pre_cutoff_dir = write_data_folder(
        tmp_path, stored_items=awkward["stored_items"], status_updates=past_updates
    )
    for row in collect_records(models.predict_next_fault(spark, pre_cutoff_dir)):
        assert row["fault_chance"] == result[row["item_id"]]["fault_chance"]


@pytest.mark.parametrize(
    "logs", [{}, {"1": ["fault"]}, {"1": ["fault"], "2": ["normal"]}]
)
def test_predictions_handle_minimal_history(spark, tmp_path, logs):
    data_dir = write_status_history_tables(
        tmp_path, [item("1"), item("2"), ("3", *[None] * 5)], logs
    )
    assert [
        row["fault_chance"]
        for row in collect_records(models.predict_next_fault(spark, data_dir))
    ] == [0.5] * 3


def test_triage_ranks_all_undetermined_items_using_only_text_features(spark, any_dir):
    item_histories = read_stored_item_histories(any_dir, "seq")
    undetermined_items = {
        row["item_id"]: (row, history)
        for row, history in item_histories
        if row["status"] == "undetermined"
    }
    result = collect_records(models.triage_undetermined_items(spark, any_dir))
    result.sort(key=lambda row: (-row["fault_chance"], row["item_id"]))
    assert [row["review_position"] for row in result] == list(
        range(1, len(undetermined_items) + 1)
    )
    scores_by_features = {}
    for row in result:
        stored_item, history = undetermined_items[row["item_id"]]
        labels = (
            update["status"]
            for update in history
            if update["status"] in ("normal", "fault")
        )
        assert row["first_verdict"] == next(labels, None)
        assert (
            scores_by_features.setdefault(
                (stored_item["name"], stored_item["image"]), row["fault_chance"]
            )
            == row["fault_chance"]
        )


def test_both_classifiers_learn_synthetic_category_and_site_signals(spark, tmp_path):
    features_by_status = {
        "fault": ("Fan x-1", "https://h/east/{}.jpg"),
        "normal": ("pump x-1", "https://h/west/{}.jpg"),
    }
    training_items = [
        item(f"{status}-{i}", name, image.format(i), status)
        for status, (name, image) in features_by_status.items()
        for i in range(40)
    ]
    unseen_examples = [
        ("both", "fan y-2", "east/a.jpg"),
        ("kind", "fan", None),
        ("none", None, ""),
        ("safe", "pump", ""),
    ]
    stored_items = training_items + [
        item(*fields, status="undetermined") for fields in unseen_examples
    ]
    data_dir = write_status_history_tables(
        tmp_path, stored_items, {row[0]: [row[3]] for row in training_items}
    )
    for model in (models.triage_undetermined_items, models.predict_next_fault):
        scores = {
            row["item_id"]: row["fault_chance"]
            for row in collect_records(model(spark, data_dir))
        }
        assert scores["both"] > scores["kind"] > scores["none"] > scores["safe"]


def test_both_classifiers_distinguish_two_thousand_categories(spark, tmp_path):
    labels = {f"kind{i}": ("fault", "normal")[i % 2] for i in range(2000)}
    training_items = [
        item(f"{category}-{i}", category, status=label)
        for category, label in labels.items()
        for i in range(3)
    ]
    stored_items = training_items + [
        item(category, category, status="undetermined") for category in labels
    ]
    data_dir = write_status_history_tables(
        tmp_path, stored_items, {row[0]: [row[3]] for row in training_items}
    )
    for model in (models.triage_undetermined_items, models.predict_next_fault):
        scores = {
            row["item_id"]: row["fault_chance"]
            for row in collect_records(model(spark, data_dir))
        }
        assert (
            area_under_curve(
                [
                    (scores[category], label == "fault")
                    for category, label in labels.items()
                ]
            )
            > 0.999
        )


def test_triage_predictions_exceed_auc_threshold(spark, sample_dir):
    result = collect_records(models.triage_undetermined_items(spark, sample_dir))
    scores_and_labels = [
        (row["fault_chance"], row["first_verdict"] == "fault")
        for row in result
        if row["first_verdict"]
    ]
    assert area_under_curve(scores_and_labels) > 0.62


@pytest.mark.parametrize(
    "examples", [[item("1")], [item("1", None, None), item("2", None, None, "fault")]]
)
def test_triage_returns_neutral_probability_with_insufficient_training_data(
    spark, tmp_path, examples
):
    data_dir = write_status_history_tables(
        tmp_path, [*examples, item("3", status="undetermined")], {}
    )
    assert [
        row["fault_chance"]
        for row in collect_records(models.triage_undetermined_items(spark, data_dir))
    ] == [0.5]


def test_clusters_are_compact_and_converged(spark, any_dir):
    expected = {}
    for stored_item, history in read_stored_item_histories(any_dir, "seq"):
        if len(statuses := [row["status"] for row in history]) >= 5:
            change_count = sum(
                from_status != to_status
                for from_status, to_status in pairwise(statuses)
            )
            shares = statuses.count("fault") / len(statuses), statuses.count(
                "undetermined"
            ) / len(statuses)
            expected[stored_item["item_id"]] = [
                *shares,
                change_count / (len(statuses) - 1),
            ]
    result = collect_records(models.cluster_item_behaviour(spark, any_dir))
    assert {
        row["item_id"]: [row[column] for column in SHARE_COLUMNS] for row in result
    } == expected
    if result:
        points = np.array([expected[row["item_id"]] for row in result])
        cluster_ids = np.array([row["cluster_no"] for row in result])
        centroids = np.array(
            [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
        assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.55 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_items_with_identical_features_share_one_cluster(spark, tmp_path):
    logs = {str(i): ["normal"] * (5 + i) for i in range(6)}
    result = collect_records(
        models.cluster_item_behaviour(
            spark, write_status_history_tables(tmp_path, map(item, logs), logs)
        )
    )
    assert [row["cluster_no"] for row in result] == [0] * 6
