"""Standard directory layout for all outputs under a single root path."""

from __future__ import annotations


class Layout:
    """Paths of all table, topic, quarantine and checkpoint directories."""

    def __init__(self, root: str):
        self.root = root

        self.transactions = f"{root}/tables/transactions"
        self.features = f"{root}/tables/enriched_features"
        self.scores = f"{root}/tables/anomaly_scores"
        self.history = f"{root}/tables/scored_events"
        self.alerts = f"{root}/tables/alerts"
        self.alert_tallies = f"{root}/tables/alert_tallies"
        self.drift = f"{root}/tables/drift_events"
        self.retraining_runs = f"{root}/tables/retraining_runs"
        self.promotions = f"{root}/tables/model_versions"
        self.timings = f"{root}/tables/stage_timings"
        self.models = f"{root}/models"

        self.intake_topic = f"{root}/topics/intake"
        self.enriched_topic = f"{root}/topics/enriched"
        self.scores_topic = f"{root}/topics/scores"
        self.anomalies_topic = f"{root}/topics/anomalies"
        self.drift_topic = f"{root}/topics/drift"
        self.triggers_topic = f"{root}/topics/triggers"
        self.alerts_topic = f"{root}/topics/alerts"
        self.promotions_topic = f"{root}/topics/promotions"
        self.phases_topic = f"{root}/topics/phases"
        self.outbox = f"{root}/outbox"

        self.rejected_messages = f"{root}/quarantine/messages"
        self.payments_without_user = f"{root}/quarantine/without_user"
        self.scores_without_id = f"{root}/quarantine/without_event_id"
        self.late_scores = f"{root}/quarantine/too_late"

    def live(self, name: str) -> str:
        """Return the path of a live output: the counters, the dashboard or a chart."""
        return f"{self.root}/live/{name}"

    def restart(self, service: str) -> str:
        """Return the checkpoint directory that holds a service's offsets and state."""
        return f"{self.root}/restart/{service}"
