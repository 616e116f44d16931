"""Mix sources to target weights by pivotal sampling (dependent rounding), using only built-in Spark functions.

A source's target implies a fractional number of copies of each of its documents. The integer part is
allocated directly. The fractional parts are rounded pairwise: mass, measured in words, moves at random between
two documents until one of them has either a full extra copy or none. This preserves the pair's total mass and
each document's expected share. The undecided document moves up a reduction tree with a small fan-in, so a source
of any size ends with one undecided document, which is rounded to the nearest whole copy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.words import WORD_PATTERN
from milepost.operators.joins import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    null_safe_join,
    salted_join,
    union_all,
)
from milepost.operators.running import RunningTotals
from milepost.sources.workspace import stage, stage_measured

_IDENTITY_COLUMNS = ["source", "doc_id", "text_hash"]


@dataclass(frozen=True)
class Mixture:
    """Configures how many words to sample from each source.

    ``weights`` are assigned cyclically to the sources in code-point order, nulls last. The total budget, ``volume``
    times the corpus word count, is split by these weights. Each source is capped at ``max_epochs`` times its own
    word count, and the excess is redistributed to the others by weight. ``fan_in`` is the average number of
    documents per node of the reduction tree.
    """

    weights: Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    fan_in: int = 48

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or min(self.volume, self.max_epochs) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "A mixture needs positive weights, no negative amounts and a fan-in of 2 or more"
            )


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    Each source's sampled word count is within half a document of its target. Random draws are derived from row
    hashes, so results are deterministic across reruns and task retries, regardless of input partitioning.

    Null sources and ids are treated as ordinary values. A null or blank text has size 0 and gets no copies. Rows
    with the same source, id and text are sampled together as one document of their combined size. Empty input
    produces an empty plan, and other columns are ignored. Texts are always counted and copied in full.
    """
    identities = stage(_select_identities(documents).drop("row"))
    plan = null_safe_join(
        identities, _allocate_copies(identities, mixture), _IDENTITY_COLUMNS
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row once per copy allocated by :func:`plan_mix`, preserving all columns."""
    identities = _select_identities(documents)
    sampled = _allocate_copies(identities, mixture).filter("copies > 0")
    rows = null_safe_join(identities.drop("size"), sampled, _IDENTITY_COLUMNS)
    return rows.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def with_source_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` word count to a table of ``source`` and ``source_size``. Supports any number of sources."""
    ranked = RunningTotals(
        [], [F.asc_nulls_last("source")], {"place": "1"}
    ).over_any_groups(sizes)
    weights = F.lit([float(weight) for weight in mixture.weights])
    weighted = ranked.withColumns(
        {
            "weight": F.get(
                weights, ((F.col("place") - 1) % len(mixture.weights)).cast("int")
            ),
            "cap": F.col("source_size") * float(mixture.max_epochs),
        }
    )
    total_words, total_weight = (
        weighted.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    # Water-filling: sources reach their caps in order of cap / weight. Assuming that only the sources before a given
    # one are capped gives a lower bound on words per unit weight. It is exact for one source, so take the maximum.
    running_totals = RunningTotals(
        [], [F.expr("cap / weight"), "place"], {"caps": "cap", "weights": "weight"}
    )
    remaining_budget = F.lit(float(mixture.volume * total_words)) - F.expr("caps - cap")
    words_per_weight = F.try_divide(
        remaining_budget, F.lit(total_weight) - F.expr("weights - weight")
    )
    water_level = (
        running_totals.over_any_groups(weighted).agg(F.max(words_per_weight)).first()[0]
        or 0.0
    )
    return weighted.select(
        *sizes.columns, F.least("cap", F.col("weight") * water_level).alias("target")
    )


def _select_identities(documents: DataFrame) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    return documents.select(
        "source",
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        word_count.alias("size"),
        F.struct("*").alias("row"),
    )


def _allocate_copies(identities: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``copies`` for each distinct (source, id, text hash) key."""
    units = stage(
        identities.groupBy(*_IDENTITY_COLUMNS).agg(F.sum("size").alias("size"))
    )
    sizes, metrics = stage_measured(
        units.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("nodes")
        ),
        most=F.max("nodes"),
    )
    hot_keys = [
        row.source
        for row in sizes.filter(F.col("nodes") >= HOT_KEY_ROWS)
        .sort(F.desc("nodes"))
        .take(MAX_HOT_KEYS)
    ]
    with_rates = salted_join(
        units, stage(with_source_targets(sizes, mixture)), "source", "inner", hot_keys
    ).withColumn("rate", F.expr("if(size = 0, 0, target / source_size)"))
    undecided = with_rates.filter("rate > floor(rate)").selectExpr(
        "source",
        "nodes",
        "struct(struct(doc_id, text_hash) AS id, size, (rate - floor(rate)) * size AS mass) AS unit",
    )
    extra_copies = _sample_extra_copies(
        undecided, metrics["most"] or 0, mixture
    ).withColumn("extra", F.lit(1))
    return null_safe_join(
        with_rates, extra_copies, _IDENTITY_COLUMNS, "left"
    ).selectExpr(
        *_IDENTITY_COLUMNS,
        "source_size",
        "target",
        "floor(rate) + coalesce(extra, 0) AS copies",
    )


def _sample_extra_copies(
    undecided: DataFrame, max_units_per_source: int, mixture: Mixture
) -> DataFrame:
    """Return the keys selected for an extra copy. Each ``unit`` starts with ``mass / size`` of a copy."""
    selected, level = [], 0
    while mixture.fan_in**level < max_units_per_source:
        level += 1
        salt = F.lit(f"{mixture.seed}/{level}")
        with_draws = undecided.withColumns(
            {
                "nodes": F.ceil(F.col("nodes") / mixture.fan_in),
                "draw": F.xxhash64("unit.id", salt),
            }
        )
        grouped_units = with_draws.groupBy(
            "source", "nodes", F.pmod("draw", "nodes")
        ).agg(
            F.sort_array(F.collect_list(F.struct("draw", "unit")))
            .getField("unit")
            .alias("units")
        )
        nodes = stage(
            grouped_units.select(
                "source",
                "nodes",
                _reduce_pivotal_units(F.col("units"), salt).alias("outcome"),
            )
        )
        selected.append(nodes.select("source", F.inline("outcome.winners")))
        undecided = nodes.select("source", "nodes", "outcome.unit")
    return union_all(
        *selected,
        undecided.filter("2 * unit.mass >= unit.size").select("source", "unit.id.*"),
    )


def _reduce_pivotal_units(units: Column, salt: Column) -> Column:
    """Reduce a tree node to its remaining undecided ``unit`` and the ids selected for an extra copy (``winners``)."""
    initial = F.struct(
        units[0].alias("unit"), F.slice(units.getField("id"), 1, 0).alias("winners")
    )
    return F.aggregate(
        F.slice(units, 2, F.size(units)),
        initial,
        lambda state, unit: _pivotal_step(state, unit, salt),
    )


def _pivotal_step(state: Column, incoming: Column, salt: Column) -> Column:
    """Run one pivotal sampling step: one of two units is randomly chosen to take their total mass, up to its size."""
    current = state["unit"]
    total_mass = current["mass"] + incoming["mass"]
    max_mass = F.least(total_mass, current["size"])
    min_mass = F.greatest(total_mass - incoming["size"], F.lit(0))
    uniform = F.shiftrightunsigned(
        F.xxhash64(current["id"], incoming["id"], salt), 11
    ) / float(1 << 53)

    def with_mass(unit: Column, mass: Column) -> Column:
        return F.struct(
            unit["id"].alias("id"), unit["size"].alias("size"), mass.alias("mass")
        ).alias("unit")

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        selected_ids = F.array_append(state["winners"], receiver["id"]).alias("winners")
        receiver_selected = F.struct(
            with_mass(donor, total_mass - receiver["size"]), selected_ids
        )
        donor_rejected = F.struct(
            with_mass(receiver, total_mass), state["winners"].alias("winners")
        )
        return F.when(total_mass >= receiver["size"], receiver_selected).otherwise(
            donor_rejected
        )

    current_is_receiver = uniform * (max_mass - min_mass) < current["mass"] - min_mass
    return F.when(current_is_receiver, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
