"""An exact edit-distance join that uses blocking and avoids all-pairs comparison in large blocks.

If a name is split into k + 1 segments, k edits leave at least one intact and near its original position (Li, Deng,
Wang and Feng, "Pass-Join", VLDB 2011). Names that share such a segment form a block. Real names share suffixes
like "hospital", so some blocks are very large. In those, the common prefix and suffix are ignored, which does not
affect edit distance, and names are joined on their deletion variants: two names within k edits become equal
after deleting at most k characters from each. No matches are missed, and the cost per name is fixed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import null_safe_join, union_all
from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import stage

# A block is compared pairwise if that takes at most this many comparisons per name.
PAIRS_PER_NAME = 16


def find_nearest_names(
    wanted: DataFrame,
    known: DataFrame,
    max_edits: int,
    pairs_per_name: int = PAIRS_PER_NAME,
) -> DataFrame:
    """Return the ``id`` and ``distance`` of the closest match in ``known`` for each distinct ``name`` in ``wanted``.

    Ties are broken by lowest id. Names with no match within ``max_edits`` are omitted.
    """
    names = stage(
        union_all(
            wanted.selectExpr("name", "true AS wanted"), known.select("name", "id")
        )
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("id").alias("id"), F.max("wanted").alias("wanted"))
    )
    exact_matches = names.filter("wanted AND id IS NOT NULL").selectExpr(
        "name", "id", "0 AS distance"
    )
    pairs = generate_candidate_pairs(
        names.filter("id IS NULL"),
        names.filter("id IS NOT NULL"),
        max_edits,
        pairs_per_name,
    )
    scored = pairs.select(
        "name", "id", F.levenshtein("name", "known_name", max_edits).alias("distance")
    )
    fuzzy_matches = (
        scored.filter("distance >= 0")
        .groupBy("name")
        .agg(F.expr("min(struct(distance, id)) AS nearest"))
    )
    return exact_matches.unionByName(fuzzy_matches.select("name", "nearest.*"))


def generate_candidate_pairs(
    unmatched: DataFrame,
    known: DataFrame,
    max_edits: int,
    pairs_per_name: int = PAIRS_PER_NAME,
) -> DataFrame:
    """Return distinct pairs of an unmatched ``name`` and a ``known_name`` (with its ``id``) that could match."""
    segments = _segment_blocks(unmatched, known, max_edits)
    block_stats = segments.groupBy("block").agg(
        F.expr("double(count(id)) * count_if(id IS NULL) / count(*) AS pairs_per_name"),
        F.expr(f"{_common_prefix_length('min(name)', 'max(name)')} AS head"),
        F.expr(
            f"{_common_prefix_length('min(reverse(name))', 'max(reverse(name))')} AS tail"
        ),
        F.expr("min(length(name)) AS shortest"),
    )
    members = stage(
        null_safe_join(segments, block_stats.filter("pairs_per_name > 0"), "block")
    )

    is_small = F.col("pairs_per_name") <= pairs_per_name
    blocks = union_all(
        members.filter(is_small),
        _deletion_variants(members.filter(~is_small), max_edits),
    )
    candidates = blocks.filter("id IS NOT NULL").selectExpr(
        "block", "id", "name AS known_name"
    )
    return (
        blocks.filter("id IS NULL")
        .select("block", "name")
        .join(candidates, "block")
        .drop("block")
        .distinct()
    )


def _segment_blocks(
    unmatched: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Generate blocking keys for each name. Rows with an ``id`` are known names; ``width`` is their length."""
    num_segments = max_edits + 1
    widths = f"explode(sequence(greatest(length(name) - {max_edits}, 0), length(name) + {max_edits})) AS width"
    names = union_all(
        known.selectExpr("name", "id", "length(name) AS width"),
        unmatched.selectExpr("name", widths),
    )
    segments = names.selectExpr(
        "*",
        "length(name) - width AS surplus",
        f"explode(sequence(0, {max_edits})) AS segment",
    )
    # At least one intact segment has no more edits than segments on each side of it, which bounds the shift.
    shifts = f"""sequence(greatest(-segment, surplus - ({max_edits} - segment)),
                          least(segment, surplus + ({max_edits} - segment)))"""
    spans = segments.selectExpr(
        "*", f"explode(if(id IS NULL, {shifts}, array(0))) AS shift"
    ).selectExpr(
        "*",
        f"int(segment * width DIV {num_segments}) + shift AS start",
        f"int((segment + 1) * width DIV {num_segments} - segment * width DIV {num_segments}) AS size",
    )
    blocking_key = "xxhash64(width, segment, substr(name, start + 1, size)) AS block"
    return spans.filter("start >= 0 AND start + size <= length(name)").selectExpr(
        "name", "id", blocking_key
    )


def _deletion_variants(members: DataFrame, max_edits: int) -> DataFrame:
    """Generate a blocking key per deletion variant, deleting only between the common prefix and suffix."""
    spans = members.selectExpr(
        "name", "id", "head", "length(name) - least(tail, shortest - head) AS last"
    ).distinct()
    # Repartition first, since a few names explode into many variants.
    variants = spans.repartition(
        get_shuffle_partitions(members.sparkSession), "name"
    ).withColumn("variant", F.col("name"))
    for _ in range(max_edits):
        # Delete right to left so each set of positions is generated once. Position ``head`` means stop deleting.
        variants = variants.withColumn(
            "place", F.expr("explode(sequence(head, last))")
        ).withColumns(
            {
                "variant": F.expr(
                    "if(place > head, overlay(variant, '', place, 1), variant)"
                ),
                "last": F.expr("greatest(place - 1, head)"),
            }
        )
    return variants.selectExpr("name", "id", "xxhash64(variant) AS block").distinct()


def _common_prefix_length(least: str, greatest: str) -> str:
    """Build SQL for the common prefix length of all strings that sort between ``least`` and ``greatest``."""
    char_matches = f"zip_with(split({least}, ''), split({greatest}, ''), (one, other) -> one <=> other AND one != '')"
    return f"int(array_position(array_append({char_matches}, false), false) - 1)"
