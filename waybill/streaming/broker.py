"""Topic-to-topic enrichment, metrics and feature jobs, with raw keys and framed Avro values."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.enrich import enrich, has_required_fields
from waybill.operators.features import compute_rolling_features
from waybill.operators.messages import (
    ORDER_EVENT_FORMAT,
    MessageFormat,
    decode_messages,
    encode_messages,
)
from waybill.operators.metrics import facility_metrics
from waybill.schema import (
    DEFAULT_TIER,
    ENRICHED_FIELDS,
    FEATURE_FIELDS,
    METRIC_FIELDS,
    Field,
    names,
)
from waybill.sources.topics import Topic
from waybill.streaming.runtime import run_in_stages, start

# Each record's first field is sent as the message key, so it is excluded from the value. The schema
# IDs are defaults; a schema registry assigns its own when ``avro_schema()`` is registered.
ENRICHED_FORMAT = MessageFormat(
    "EnrichedEvent",
    {
        4201: ENRICHED_FIELDS[1:],
        # The tier is a string, so adding one to the order topic needs no new schema version here.
        4202: (*ENRICHED_FIELDS[1:], Field("priority_tier", default=DEFAULT_TIER)),
    },
)
METRIC_FORMAT = MessageFormat("FacilityMetrics", {4301: METRIC_FIELDS[1:]})
FEATURE_FORMAT = MessageFormat("FacilityFeatures", {4401: FEATURE_FIELDS[1:]})
DEAD_LETTER_FORMAT = MessageFormat(
    "DeadLetter",
    {
        4501: (
            Field("reason"),
            Field("payload", "binary", nullable=True),
            Field("rowtime", "timestamp"),
            Field("source_partition", "int"),
            Field("source_offset", "bigint", nullable=True),
        )
    },
)
# Dead-letter reason for a message that decodes but is missing its order, facility or state.
INCOMPLETE_EVENT_REASON = "gated"


def decode_messages_strict(
    messages_df: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Decode messages written by this pipeline and add ``key``. Any decode error fails the query."""
    decoded_df = decode_messages(
        messages_df.drop(*names(message_format.fields)), message_format
    )
    error_message = F.concat(
        F.lit(f"cannot read a {message_format.name} message: "), "status"
    )
    valid_df = decoded_df.filter(
        F.assert_true(F.col("status") == "ok", error_message).isNull()
    )
    return valid_df.withColumn("key", F.col("message_key").cast("string"))


@dataclass(frozen=True)
class TopicFlow:
    """A topic-to-topic pipeline of the three core jobs, with offsets stored under ``checkpoints``.

    Every order message becomes either an enriched event or a dead-letter record containing the
    original key, raw payload, source partition and offset, and rejection reason.

    Enriched events preserve the ``rowtime`` of the source event, so window assignment is unaffected
    by enrichment lag or replays.
    """

    spark: SparkSession
    enriched: Topic
    metrics: Topic
    features: Topic
    dead_letters: Topic
    checkpoints: str
    every: timedelta | None = None
    order_format: MessageFormat = ORDER_EVENT_FORMAT
    enriched_format: MessageFormat = ENRICHED_FORMAT
    metric_format: MessageFormat = METRIC_FORMAT
    feature_format: MessageFormat = FEATURE_FORMAT
    dead_letter_format: MessageFormat = DEAD_LETTER_FORMAT

    def run(self, messages_df: DataFrame) -> None:
        """Run all jobs on the available order messages, or indefinitely if ``every`` is set."""
        run_in_stages(
            [
                lambda: self.start_enrichment(messages_df),
                lambda: self.start_dead_letters(messages_df),
            ],
            [self.start_metrics, self.start_features],
            overlap=self.every is not None,
        )

    def start_enrichment(self, messages_df: DataFrame) -> StreamingQuery:
        """Start the job from the order topic to the enriched topic."""
        enriched_df = enrich(
            decode_messages(messages_df, self.order_format), ["priority_tier"]
        )
        return self._publish(
            "enrichment", enriched_df, self.enriched, self.enriched_format
        )

    def start_dead_letters(self, messages_df: DataFrame) -> StreamingQuery:
        """Start the job that routes invalid order messages to the dead-letter topic."""
        rejected_df = decode_messages(messages_df, self.order_format).filter(
            ~has_required_fields()
        )
        dead_letters_df = rejected_df.withColumns(
            {
                "key": F.col("message_key"),
                "reason": F.when(
                    F.col("status") == "ok", INCOMPLETE_EVENT_REASON
                ).otherwise(F.col("status")),
                "payload": F.col("message_value"),
            }
        )
        return self._publish(
            "dead-letters", dead_letters_df, self.dead_letters, self.dead_letter_format
        )

    def start_metrics(self) -> StreamingQuery:
        """Start the job from the enriched topic to the metrics topic."""
        metrics_df = facility_metrics(self._follow_enriched())
        return self._publish("metrics", metrics_df, self.metrics, self.metric_format)

    def start_features(self) -> StreamingQuery:
        """Start the job from the enriched topic to the features topic."""
        features_df = compute_rolling_features(self._follow_enriched())
        return self._publish(
            "features", features_df, self.features, self.feature_format
        )

    def _follow_enriched(self) -> DataFrame:
        return decode_messages_strict(
            self.enriched.follow(self.spark), self.enriched_format
        )

    def _publish(
        self, job_name: str, df: DataFrame, topic: Topic, message_format: MessageFormat
    ) -> StreamingQuery:
        writer = topic.writer(encode_messages(df, message_format, key="key"))
        return start(self.spark, writer, f"{self.checkpoints}/{job_name}", self.every)
