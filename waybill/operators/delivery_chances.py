"""Model each facility's state transitions as an absorbing Markov chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.events import in_state
from waybill.schema import CANCELLED, DELIVERED, OPEN_STATES, ORDER_STATES

# Absorbs paths that never reach a terminal state: no outgoing transitions, or a closed cycle.
_DEAD_END_STATE = "NOWHERE"
_TARGET_STATES = (*ORDER_STATES, _DEAD_END_STATE)


def compute_delivery_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of eventual delivery and cancellation per facility and open state.

    Transition probabilities are proportional to the observed counts, and paths can have any length.
    Events are aggregated into one transition matrix per facility, stored as one weight array per
    open state. Eliminating the open states one by one solves the chain exactly and without
    subtraction, so an unreachable terminal state gets a probability of exactly 0.
    """
    matrices = _count_transitions(events)
    for state in OPEN_STATES:
        matrices = _eliminate_state(matrices, state)
    probabilities_by_state = F.map_from_arrays(
        F.lit(list(OPEN_STATES)), F.array(*OPEN_STATES)
    )
    probabilities = probabilities_by_state[F.col("from_state")]
    # Clamp so that floating-point error cannot push the sum of the two probabilities above 1.
    p_delivered = F.least(probabilities[_TARGET_STATES.index(DELIVERED)], F.lit(1.0))
    p_cancelled = F.least(
        probabilities[_TARGET_STATES.index(CANCELLED)], 1 - p_delivered
    )
    return matrices.select("*", F.inline("starts")).select(
        "facility_id",
        "from_state",
        "move_count",
        p_delivered.alias("p_delivered"),
        p_cancelled.alias("p_cancelled"),
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Build a transition count matrix per facility, with observed source states in ``starts``."""
    target_counts = F.array(
        *(F.count_if(in_state(target)).cast("double") for target in _TARGET_STATES)
    )

    def get_outgoing_weights(state: str) -> Column:
        weights = F.max(F.when(F.col("from_state") == state, F.col("weights")))
        return F.coalesce(weights, F.lit([0.0] * len(_TARGET_STATES))).alias(state)

    source_states = F.collect_list(F.struct("from_state", "move_count")).alias("starts")
    return (
        events.filter(
            F.col("previous_state").isin(*OPEN_STATES) & in_state(*ORDER_STATES)
        )
        .groupBy("facility_id", F.col("previous_state").alias("from_state"))
        .agg(F.count("*").alias("move_count"), target_counts.alias("weights"))
        .groupBy("facility_id")
        .agg(source_states, *map(get_outgoing_weights, OPEN_STATES))
    )


def _eliminate_state(matrices: DataFrame, state: str) -> DataFrame:
    """Eliminate ``state`` by redistributing its incoming weights across its successor states."""
    state_index = _TARGET_STATES.index(state)
    without_self_loop = F.transform(
        state, lambda weight, i: F.when(i == state_index, 0.0).otherwise(weight)
    )
    outgoing_total = F.aggregate(
        state, F.lit(0.0), lambda total, weight: total + weight
    )
    probabilities = F.transform(state, lambda weight: weight / F.col("leaving"))
    dead_end_row = F.lit(
        [float(target == _DEAD_END_STATE) for target in _TARGET_STATES]
    )

    def redistribute_weights(source: str) -> Column:
        def add_indirect_weight(weight: Column, i: Column) -> Column:
            return F.when(i == state_index, 0.0).otherwise(
                weight + F.col(source)[state_index] * F.col(state)[i]
            )

        return F.transform(source, add_indirect_weight)

    return (
        matrices.withColumn(state, without_self_loop)
        .withColumn("leaving", outgoing_total)
        .withColumn(
            state, F.when(F.col("leaving") == 0, dead_end_row).otherwise(probabilities)
        )
        .withColumns(
            {
                source: redistribute_weights(source)
                for source in OPEN_STATES
                if source != state
            }
        )
    )
