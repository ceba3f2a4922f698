"""Row-by-row reference implementations used to verify the distributed operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np

from tests.builders import SECOND
from tillwatch.models.forest import FEATURES, seeded_forest

COOLDOWN_SECONDS = {"LOW": 600, "MEDIUM": 300, "HIGH": 120, "CRITICAL": 60}
RUN_COLUMNS = (
    "msg_id",
    "n_samples",
    "status",
    "old_accuracy",
    "new_accuracy",
    "active_version",
)


def clean(value: float | bool | None) -> float:
    return float(value) if value is not None and math.isfinite(value) else 0.0


def vector(row: dict) -> dict[str, float]:
    return {name: clean(row.get(name)) for name in FEATURES}


def in_order(rows: Iterable[dict], time_col: str = "ts") -> list[dict]:
    return sorted(rows, key=lambda row: (row[time_col], row["msg_id"]))


def group_rows(rows: Iterable[dict], key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def segment(row: dict) -> str:
    known_categories = (
        "grocery",
        "restaurant",
        "gas",
        "retail",
        "crypto",
        "wire_transfer",
    )
    return (
        row["merchant_category"]
        if row["merchant_category"] in known_categories
        else "other"
    )


def filter_decodable(rows: Iterable[dict]) -> list[dict]:
    """Return the payments whose messages the feature service accepts."""
    return [
        row
        for row in rows
        if row["user_id"] is not None and row["amount"] in (None, clean(row["amount"]))
    ]


def is_error(row: dict) -> bool:
    return bool(row["is_anomaly"]) != (row["anomaly_label"] or 0)


def mean_and_std(values: Sequence[float]) -> tuple[float, float]:
    values = np.asarray(values)
    return float(values.mean()), float(values.std(ddof=1)) if np.ptp(values) else 0.0


def thresholds(scores: Iterable[float | None], threshold_pct: int = 70) -> list[tuple]:
    """Return the anomaly rate, adaptive threshold and anomaly flag for each score."""
    recent_flags, steps = [], []
    for score in map(clean, scores):
        recent_flags = [*recent_flags[-999:], score > threshold_pct / 100]
        rate = (
            sum(recent_flags) / len(recent_flags) if len(recent_flags) >= 100 else None
        )
        if rate is not None:
            threshold_pct = min(
                95, max(50, threshold_pct + (rate > 0.05) - (rate < 0.001))
            )
        steps.append((rate, threshold_pct / 100, score > threshold_pct / 100))
    return steps


def expected_error_states(errors: Iterable[bool]) -> list[tuple]:
    """Return the DDM status, row count and error count after each row."""
    states = []
    n_seen = 0
    n_errors = 0
    best = (math.inf, 0)
    for error in errors:
        n_seen = n_seen + 1
        n_errors = n_errors + error
        status = None
        if n_seen >= 30:
            p = n_errors / n_seen
            s = math.sqrt(p * (1 - p) / n_seen)
            best = (p, s) if p + s < best[0] + best[1] else best
            status = (
                "drift"
                if p + s > best[0] + 3 * best[1]
                else "warning" if p + s > best[0] + 2 * best[1] else None
            )
        states.append((status, n_seen, n_errors))
        if status == "drift":
            n_seen, n_errors, best = 0, 0, (math.inf, 0)
    return states


def has_change_point(values: Sequence[float], splits: Iterable[int]) -> bool:
    n = len(values)
    prefix_sums = np.cumsum(values).tolist()
    variance = float(np.var(values))
    for n0 in (n0 for n0 in splits if 5 <= n0 <= n - 5):
        m = 1 / (1 / n0 + 1 / (n - n0))
        log_term = math.log(2 * math.log(n) / 0.002)
        mean_diff = prefix_sums[n0 - 1] / n0 - (
            prefix_sums[-1] - prefix_sums[n0 - 1]
        ) / (n - n0)
        if abs(mean_diff) > math.sqrt(2 * variance * log_term / m) + 2 * log_term / (
            3 * m
        ):
            return True
    return False


def expected_drift_reports(rows: Iterable[dict], time_col: str) -> list[tuple]:
    """Return the feature, message id, timestamp, drift type and detector of each drift report."""
    rows = in_order(rows, time_col)
    reports = [
        ("error_rate", row["msg_id"], row[time_col], "concept", "DDM")
        for row, state in zip(rows, expected_error_states(map(is_error, rows)))
        if state[0] == "drift"
    ]
    for feature in ("amount", "amount_zscore", "anomaly_score"):
        window = []
        for minute_rows in group_rows(
            rows, lambda row: row[time_col] // (60 * SECOND)
        ).values():
            window.append([clean(row[feature]) for row in minute_rows])
            prev_length = len(window)
            while has_change_point(
                np.concatenate(window), np.cumsum(list(map(len, window))).tolist()
            ):
                del window[0]
            if len(window) < prev_length:
                reports.append(
                    (
                        feature,
                        minute_rows[-1]["msg_id"],
                        minute_rows[-1][time_col],
                        "data",
                        "ADWIN",
                    )
                )
    return reports


def expected_window_shifts(values: Sequence[float]) -> list[tuple[int, int, int]]:
    """Return the index and the old and new window lengths for each event that shrinks the ADWIN window."""
    shifts, start = [], 0
    for end in range(1, len(values) + 1):
        latest_odd_multiples = (
            range(step, end + 1, 2 * step)[-2:]
            for step in (1 << bit for bit in range(20))
        )
        boundaries = sorted(
            boundary for multiples in latest_odd_multiples for boundary in multiples
        )
        prev_start = start
        while has_change_point(
            values[start:end], [boundary - start for boundary in boundaries]
        ):
            start = next(boundary for boundary in boundaries if boundary > start)
        if start > prev_start:
            shifts.append((end - 1, end - prev_start, end - start))
    return shifts


def expected_period_starts(timestamps: Iterable[int], seconds: float) -> list[int]:
    """Return the start of the period that each timestamp falls in."""
    starts = []
    for ts in timestamps:
        starts.append(
            starts[-1] if starts and ts < starts[-1] + seconds * SECOND else ts
        )
    return starts


def severity(score: float | None) -> str:
    return list(COOLDOWN_SECONDS)[
        sum(clean(score) >= min_score for min_score in (0.8, 0.9, 0.95))
    ]


def expected_alerts(rows: Iterable[dict], time_col: str) -> list[tuple[int, str]]:
    """Return the message id and severity of each alert."""
    anomalies = in_order((row for row in rows if row["is_anomaly"]), time_col)
    alerts = []
    groups = group_rows(
        anomalies, lambda row: (row["user_id"] or 0, severity(row["anomaly_score"]))
    )
    for (_, level), group in groups.items():
        starts = expected_period_starts(
            [row[time_col] for row in group], COOLDOWN_SECONDS[level]
        )
        alerts += [
            (group[starts.index(start)]["msg_id"], level) for start in set(starts)
        ]
    return alerts


def expected_arrival_window_stats(rows: Iterable[dict]) -> list[tuple]:
    """Return each payment's message id, rolling mean, standard deviation and z-score, computed in arrival order."""
    stats = []
    for user_rows in group_rows(
        in_order(rows, "arrived_at"), lambda row: row["user_id"]
    ).values():
        window = []
        for row in user_rows:
            is_idle = (
                window and row["arrived_at"] - window[-1]["arrived_at"] >= 120 * SECOND
            )
            window = [
                *(
                    entry
                    for entry in window
                    if not is_idle and entry["ts"] > row["ts"] - 60 * SECOND
                ),
                row,
            ]
            mean, std = mean_and_std([clean(entry["amount"]) for entry in window])
            stats.append(
                (row["msg_id"], mean, std, (clean(row["amount"]) - mean) / max(std, 1))
            )
    return stats


@cache
def _seeded_splits() -> tuple[list, list]:
    nodes = seeded_forest().to_nodes()
    return nodes.field("feature").to_numpy(zero_copy_only=False), nodes.field(
        "split_at"
    ).to_numpy(zero_copy_only=False)


def seeded_tree_paths(row: dict) -> list[list[tuple[int, int]]]:
    """Return the row's root-to-leaf path through each complete tree, as (tree, node) pairs."""
    (features, splits), values, paths = _seeded_splits(), vector(row), []
    for tree in range(25):
        nodes = [1]
        while len(nodes) <= 15:
            index = tree * 65_535 + nodes[-1] - 1
            nodes.append(2 * nodes[-1] + int(values[features[index]] >= splits[index]))
        paths.append([(tree, node) for node in nodes])
    return paths


def count_node_masses(rows: Iterable[dict]) -> Counter:
    return Counter(
        node for row in rows for path in seeded_tree_paths(row) for node in path
    )


def tree_score(row: dict, mass: Counter) -> float:
    n_rows, total = mass[0, 1], 0
    for path in seeded_tree_paths(row):
        depth = next(
            (depth for depth, node in enumerate(path) if mass[node] <= n_rows / 10), 15
        )
        total += mass[path[depth]] * 2**depth
    return 1 - total / (25 * n_rows * 2**15) if n_rows else 0.0


def deviation_score(row: dict, amounts: Sequence[float]) -> float:
    mean, std = mean_and_std(amounts) if len(amounts) else (0, 0)
    return min(1.0, abs(clean(row["amount"]) - mean) / (10 * std)) if std else 0.0


def expected_online_scores(rows: Sequence[dict]) -> list[tuple]:
    """Return each row's message id and tree, deviation and anomaly scores from a model trained online from scratch."""
    amounts = np.array([clean(row["amount"]) for row in rows])
    scores = []
    for start in range(0, len(rows), 250):
        mass = count_node_masses(rows[max(start - 250, 0) : start])
        for index, row in enumerate(rows[start : start + 250], start):
            tree = tree_score(row, mass)
            deviation = deviation_score(row, amounts[:index])
            scores.append(
                (row["msg_id"], tree, deviation, round(0.7 * tree + 0.3 * deviation, 6))
            )
    return scores


def expected_online_flags(rows: Sequence[dict]) -> list[tuple]:
    """Return ``expected_online_scores`` with the threshold and anomaly flag appended to each row."""
    scores = expected_online_scores(rows)
    return [
        (*score, *step[1:])
        for score, step in zip(scores, thresholds(score[-1] for score in scores))
    ]


def accuracy(train_rows: list[dict], eval_rows: list[dict]) -> float:
    """Return the accuracy on ``eval_rows`` of a model trained on ``train_rows``, oldest first."""
    end = len(train_rows) // 250 * 250
    mass = count_node_masses(train_rows[end - 250 : end])
    amounts = [clean(row["amount"]) for row in train_rows]
    scores = [
        0.7 * tree_score(row, mass) + 0.3 * deviation_score(row, amounts)
        for row in eval_rows
    ]
    return sum(
        (score > 0.7) == (row["anomaly_label"] or 0)
        for score, row in zip(scores, eval_rows)
    ) / len(eval_rows)


def retraining_runs(
    rows: list[dict], row_counts: list[int], depth: int = 50_000, held_out: int = 0
) -> list[tuple]:
    """Return the outcome of a retraining run triggered at each row count, starting from an empty model store."""
    runs, champion_rows, version = [], None, None
    for msg_id, count in enumerate(row_counts):
        window = rows[:count][-depth:]
        if len(window) < 500:
            runs.append((msg_id, len(window), "insufficient_data", None, None, version))
            continue
        train_rows = window[: len(window) - held_out]
        old_acc = accuracy(champion_rows or train_rows, window[-200:])
        new_acc = accuracy(train_rows, window[-200:])
        if new_acc >= old_acc:
            champion_rows = train_rows
            version = (version or 0) + 1
        runs.append(
            (
                msg_id,
                len(window),
                "promoted" if new_acc >= old_acc else "lower_precision",
                old_acc,
                new_acc,
                version,
            )
        )
    return runs


def closed_loop(rows: Sequence[dict]) -> list[tuple]:
    """Return each time-ordered row's message id, model version and score, checking for promotions every 500 rows."""
    amounts = [clean(row["amount"]) for row in rows]
    results = []
    triggers = []
    champion_rows = None
    version = 1
    active_version = 1
    train_amounts = []
    mass = Counter()
    for start in range(0, len(rows), 250):
        if start and start % 500 == 0:
            scores = [result[2] for result in results]
            flags = (
                {"anomaly_score": score, "is_anomaly": step[2]}
                for score, step in zip(scores, thresholds(scores))
            )
            # Append the next row as a placeholder for the rest of a minute that is still incomplete.
            scored_rows = [
                *map(dict.__or__, rows, flags),
                rows[start] | {"anomaly_score": 0, "is_anomaly": False},
            ]
            drift_times = sorted(
                report[2]
                for report in expected_drift_reports(scored_rows, "ts")
                if report[2] < rows[start]["ts"]
            )
            for trigger_ts in sorted(set(expected_period_starts(drift_times, 300)))[
                len(triggers) :
            ]:
                triggers.append(trigger_ts)
                history = [row for row in rows if row["ts"] <= trigger_ts]
                if len(history) >= 500 and accuracy(
                    history, history[-200:]
                ) >= accuracy(champion_rows or [], history[-200:]):
                    champion_rows, version = history, version + 1
        if version > active_version:
            end = len(champion_rows) // 250 * 250
            active_version = version
            train_amounts = amounts[: len(champion_rows)]
            mass = count_node_masses(champion_rows[end - 250 : end])
        for row in rows[start : start + 250]:
            score = 0.7 * tree_score(row, mass) + 0.3 * deviation_score(
                row, train_amounts
            )
            results.append((row["msg_id"], active_version, round(score, 6)))
            train_amounts.append(clean(row["amount"]))
        mass = count_node_masses(rows[start : start + 250])
    return results


def roc_auc(scores_and_labels: Iterable[tuple]) -> float:
    positives, negatives = (
        np.array([s for s, label in scores_and_labels if label == target])
        for target in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives) + 1).mean() / 2)
